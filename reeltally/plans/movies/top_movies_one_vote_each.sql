WITH votes AS (
    SELECT * FROM user_ratings
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY event_epoch DESC NULLS LAST, rating DESC) = 1
)
SELECT movie_id, (SELECT min(title) FROM movies m WHERE m.movie_id = votes.movie_id) AS title,
    count(*) AS rating_count, avg(rating) AS avg_rating
FROM votes GROUP BY movie_id HAVING count(*) > 30
ORDER BY avg_rating DESC, movie_id LIMIT 5
