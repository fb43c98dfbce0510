SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg(rating) DESC, movie_id) AS INTEGER) AS place,
    movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
FROM finite_ratings JOIN movie_genres USING (movie_id)
GROUP BY genre, movie_id HAVING count(*) > 10
QUALIFY place <= 5
