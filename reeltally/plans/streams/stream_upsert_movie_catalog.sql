SELECT movie_id, title, genres, timezone('UTC', msg_time) AS updated_at
FROM (SELECT * FROM movies WHERE movie_id IS NOT NULL UNION ALL BY NAME SELECT * FROM decoded_movies)
QUALIFY row_number() OVER (
    PARTITION BY movie_id
    ORDER BY msg_time DESC NULLS LAST, msg_offset DESC, msg_partition DESC, title NULLS LAST, genres NULLS LAST
) = 1
