SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg(rating), tag) AS INTEGER) AS place,
    tag, count(*) AS rating_count, avg(rating) AS avg_rating
FROM usable_tags JOIN finite_ratings USING (movie_id) JOIN movie_genres USING (movie_id)
GROUP BY genre, tag HAVING count(*) > 10
QUALIFY place <= 5
