WITH tagged AS (
    SELECT movie_id, tag, count(*) OVER (PARTITION BY tag) AS tag_movies FROM usable_tags GROUP BY movie_id, tag
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS common_movies, a.tag_movies AS movies_a, b.tag_movies AS movies_b,
    count(*) * (SELECT count(DISTINCT movie_id) FROM tagged) / (a.tag_movies * b.tag_movies) AS lift
FROM tagged a JOIN tagged b ON a.movie_id = b.movie_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.tag_movies, b.tag_movies HAVING count(*) > 10
