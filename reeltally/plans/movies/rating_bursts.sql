SELECT d.*, count(r.rating) AS prior_count, avg(r.rating) AS prior_avg
FROM (
    SELECT movie_id, event_day, count(*) AS rating_count, avg(rating) AS avg_rating
    FROM dated_ratings GROUP BY movie_id, event_day HAVING count(*) > 10
) d
LEFT JOIN dated_ratings r ON r.movie_id = d.movie_id AND r.event_day BETWEEN d.event_day - 28 AND d.event_day - 1
GROUP BY d.movie_id, d.event_day, d.rating_count, d.avg_rating
HAVING 28 * d.rating_count > 5 * count(r.rating)
