SELECT tag,
    count(*) FILTER (event_epoch < first_use) AS before_count,
    avg(rating) FILTER (event_epoch < first_use) AS before_avg,
    count(*) FILTER (event_epoch >= first_use) AS after_count,
    avg(rating) FILTER (event_epoch >= first_use) AS after_avg
FROM (
    SELECT tag, movie_id, min(event_epoch) AS first_use
    FROM usable_tags WHERE event_epoch BETWEEN 1 AND 4102444799 GROUP BY tag, movie_id
)
JOIN dated_ratings USING (movie_id)
GROUP BY tag HAVING count(*) > 10
