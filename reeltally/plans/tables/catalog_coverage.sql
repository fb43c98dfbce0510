SELECT *, rating_count * tag_count AS pair_count
FROM (
    SELECT movie_id,
        (SELECT count(*) FROM movies m WHERE m.movie_id = ids.movie_id) AS catalog_rows,
        (SELECT count(*) FROM usable_ratings r WHERE r.movie_id = ids.movie_id) AS rating_count,
        (SELECT count(*) FROM usable_tags t WHERE t.movie_id = ids.movie_id) AS tag_count
    FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM ratings UNION SELECT movie_id FROM movie_tags) ids
    WHERE movie_id IS NOT NULL
)
