WITH RECURSIVE nodes AS (
    SELECT *, CAST(is_start AS INTEGER) / count(*) FILTER (is_start) OVER () AS start_score
    FROM (
        SELECT movie_id, count(*) AS audience,
            movie_id IN (SELECT movie_id FROM usable_tags SEMI JOIN stored_worst_tags USING (tag)) AS is_start
        FROM links GROUP BY movie_id
    )
    QUALIFY bool_or(is_start) OVER ()
),
walk(step, movie_id, score) AS (
    SELECT 0, movie_id, start_score FROM nodes
    UNION ALL
    SELECT step + 1, movie_id, 0.85 * sum(share) + 0.15 * start_score
    FROM (
        SELECT step, user_id, sum(score / audience) / count(*) AS share
        FROM walk JOIN nodes USING (movie_id) JOIN links USING (movie_id) WHERE step < 10 GROUP BY step, user_id
    )
    JOIN links USING (user_id) JOIN nodes USING (movie_id)
    GROUP BY step, movie_id, start_score
)
SELECT movie_id, is_start, score FROM walk JOIN nodes USING (movie_id) WHERE step = 10
