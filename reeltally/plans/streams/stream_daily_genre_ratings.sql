SELECT event_day, coalesce(genre, '(unknown)') AS genre, count(*) AS rating_count, avg(rating) AS avg_rating
FROM dated_decoded_ratings LEFT JOIN movie_genres USING (movie_id)
WHERE isfinite(rating)
GROUP BY ALL
