SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, movie_id) AS place
FROM (
    SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating,
        (sum(rating) + 10 * (SELECT avg(rating) FROM finite_ratings)) / (count(*) + 10) AS score
    FROM finite_ratings GROUP BY movie_id
)
