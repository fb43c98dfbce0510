WITH scored AS (
    SELECT movie_id, tag, count(*) AS tag_uses, count(*) OVER (PARTITION BY tag) AS tag_movies,
        tag_uses * ln((SELECT count(DISTINCT movie_id) FROM usable_tags) / tag_movies) AS score
    FROM usable_tags GROUP BY movie_id, tag
)
SELECT movie_id,
    CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 9) DESC, tag) AS INTEGER) AS place,
    tag, tag_uses, tag_movies, score
FROM scored QUALIFY place <= 5
