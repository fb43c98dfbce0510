SELECT movie_id, rating_count, avg_rating, CASE WHEN place <= 5 THEN CAST(place AS INTEGER) END AS top_place
FROM (
    SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating,
        row_number() OVER (ORDER BY avg(rating) DESC, movie_id) AS place
    FROM decoded_ratings GROUP BY movie_id HAVING count(*) > 10
)
