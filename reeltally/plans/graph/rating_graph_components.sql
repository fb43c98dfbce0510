WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.movie_id, b.movie_id AS neighbour_id FROM links a JOIN links b USING (user_id)
),
labels(movie_id, component_id) USING KEY (movie_id) AS (
    SELECT DISTINCT movie_id, movie_id FROM links
    UNION ALL
    SELECT n.neighbour_id, min(changed.component_id)
    FROM labels changed JOIN neighbours n USING (movie_id)
    JOIN recurring.labels known ON known.movie_id = n.neighbour_id AND changed.component_id < known.component_id
    GROUP BY n.neighbour_id
)
SELECT movie_id, component_id, movie_count, user_count
FROM labels JOIN (
    SELECT component_id, count(DISTINCT movie_id) AS movie_count, count(DISTINCT user_id) AS user_count
    FROM labels JOIN links USING (movie_id) GROUP BY component_id
) USING (component_id)
