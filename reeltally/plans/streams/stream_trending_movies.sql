SELECT window_start,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id) AS INTEGER) AS place,
    movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
FROM (
    SELECT movie_id, rating, event_day - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM dated_decoded_ratings WHERE isfinite(rating)
)
GROUP BY window_start, movie_id
QUALIFY place <= 5
