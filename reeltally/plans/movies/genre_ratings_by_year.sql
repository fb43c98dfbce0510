SELECT genre, coalesce(label, 'all') AS year_label, count(*) AS rating_count, count(DISTINCT user_id) AS user_count,
    count(DISTINCT movie_id) AS movie_count, avg(rating) AS avg_rating
FROM (
    SELECT *,
        CASE WHEN event_epoch BETWEEN 1 AND 4102444799 THEN strftime(make_timestamp(event_epoch * 1000000), '%Y')
            ELSE 'unknown' END AS label
    FROM finite_ratings
)
JOIN movie_genres USING (movie_id)
GROUP BY GROUPING SETS ((genre, label), (genre))
