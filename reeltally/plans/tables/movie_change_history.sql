WITH starts AS (
    SELECT * FROM decoded_movies
    WINDOW sent AS (PARTITION BY movie_id ORDER BY msg_time, msg_offset, msg_partition)
    QUALIFY row_number() OVER sent = 1
        OR title IS DISTINCT FROM lag(title) OVER sent
        OR genres IS DISTINCT FROM lag(genres) OVER sent
)
SELECT movie_id, CAST(row_number() OVER started AS INTEGER) AS version_no, title, genres,
    timezone('UTC', msg_time) AS valid_from, timezone('UTC', lead(msg_time) OVER started) AS valid_to
FROM starts
WINDOW started AS (PARTITION BY movie_id ORDER BY msg_time, msg_offset, msg_partition)
