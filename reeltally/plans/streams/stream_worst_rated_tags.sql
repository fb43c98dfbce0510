SELECT tag, rating_count, avg_rating, CASE WHEN place <= 5 THEN CAST(place AS INTEGER) END AS worst_place
FROM (
    SELECT tag, count(*) AS rating_count, avg(rating) AS avg_rating,
        row_number() OVER (ORDER BY avg(rating), tag) AS place
    FROM decoded_tags JOIN decoded_ratings USING (movie_id) GROUP BY tag HAVING count(*) > 10
)
