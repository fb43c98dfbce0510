WITH days AS (SELECT DISTINCT CAST(floor(epoch(msg_time) / 86400) AS INTEGER) AS day FROM all_records),
sent AS MATERIALIZED (
    SELECT day, topic, movie_id, title, rating, tag
    FROM days JOIN accepted ON origin = 'topics' AND floor(epoch(msg_time) / 86400) <= day
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY avg_rating DESC, movie_id, title NULLS FIRST) AS place
    FROM (
        SELECT day, movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
        FROM sent WHERE topic = 'ratings' GROUP BY day, movie_id HAVING count(*) > 10
    )
    LEFT JOIN (SELECT day, movie_id, title FROM sent WHERE topic = 'movies') USING (day, movie_id)
),
worst AS (
    SELECT day, t.tag, count(*) AS rating_count, avg(r.rating) AS avg_rating,
        row_number() OVER (PARTITION BY day ORDER BY round(avg(r.rating), 11), t.tag) AS place
    FROM (SELECT * FROM sent WHERE topic = 'tags') t
    JOIN (SELECT * FROM sent WHERE topic = 'ratings') r USING (day, movie_id)
    GROUP BY day, t.tag HAVING count(*) > 10
)
SELECT DATE '1970-01-01' + day AS report_day, report, CAST(place AS INTEGER) AS place,
    tag, movie_id, title, rating_count, avg_rating
FROM (SELECT 'top_rated_movies' AS report, * FROM best UNION ALL BY NAME SELECT 'worst_rated_tags' AS report, * FROM worst)
WHERE place <= 5
