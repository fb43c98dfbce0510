-- Odd steps give the offsets of movies, and even steps those of users.
WITH RECURSIVE residuals AS (SELECT user_id, movie_id, rating - avg(rating) OVER () AS residual FROM user_ratings),
edges AS (
    SELECT 0 AS side, user_id AS node, movie_id AS next_node, residual FROM residuals
    UNION ALL SELECT 1, movie_id, user_id, residual FROM residuals
),
offsets(step, node, amount) AS (
    SELECT DISTINCT 0, user_id, CAST(0 AS DOUBLE) FROM residuals
    UNION ALL
    SELECT step + 1, next_node, sum(residual - amount) / (count(*) + 10)
    FROM offsets JOIN edges USING (node) WHERE side = step % 2 AND step < 19
    GROUP BY step, next_node
)
SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating,
    (SELECT avg(rating) FROM user_ratings) + amount AS adjusted_rating
FROM user_ratings JOIN offsets ON node = movie_id AND step = 19
GROUP BY movie_id, amount
