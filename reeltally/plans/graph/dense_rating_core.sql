-- Each step peels the links of the one before, and is the last if it found none to peel.
WITH RECURSIVE peeling(user_id, movie_id, is_stable) AS (
    SELECT user_id, movie_id, false FROM links
    UNION ALL
    SELECT user_id, movie_id, bool_and(stays) OVER ()
    FROM (
        SELECT user_id, movie_id,
            count(*) OVER (PARTITION BY user_id) > 10 AND count(*) OVER (PARTITION BY movie_id) > 10 AS stays
        FROM peeling WHERE NOT is_stable
    )
    QUALIFY stays
)
SELECT movie_id, count(DISTINCT user_id) AS user_count, count(*) AS rating_count, avg(rating) AS avg_rating
FROM user_ratings JOIN peeling USING (user_id, movie_id) WHERE is_stable
GROUP BY movie_id
