SELECT tag, count(DISTINCT movie_id) AS movie_count, count(*) AS rating_count, avg(rating) AS avg_rating
FROM usable_tags JOIN usable_ratings USING (movie_id)
GROUP BY tag HAVING count(*) > 10
