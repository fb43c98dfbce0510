SELECT movie_id, count(*) AS rating_count, median(rating) AS median_rating, stddev_samp(rating) AS stddev_rating,
    count(*) FILTER (rating <= 2) AS low_count, count(*) FILTER (rating >= 4) AS high_count
FROM finite_ratings GROUP BY movie_id HAVING count(*) > 10
