WITH rated AS (
    SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count, avg(rating) AS avg_rating
    FROM user_ratings GROUP BY user_id
),
tagged AS (SELECT user_id, count(*) AS tag_count FROM usable_tags WHERE user_id IS NOT NULL GROUP BY user_id),
favourites AS (
    SELECT user_id, genre AS top_genre FROM links JOIN movie_genres USING (movie_id) GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id, coalesce(rating_count, 0) AS rating_count, coalesce(movie_count, 0) AS movie_count,
    coalesce(tag_count, 0) AS tag_count, avg_rating, top_genre
FROM rated LEFT JOIN favourites USING (user_id) FULL JOIN tagged USING (user_id)
