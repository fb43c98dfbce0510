SELECT movie_id, title, rating_count, avg_rating
FROM (SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM usable_ratings GROUP BY movie_id)
LEFT JOIN movies USING (movie_id)
