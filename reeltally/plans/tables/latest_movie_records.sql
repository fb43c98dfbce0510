SELECT movie_id, title, genres, timezone('UTC', msg_time) AS msg_time,
    count(*) OVER (PARTITION BY movie_id) AS record_count
FROM decoded_movies
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY msg_time DESC, msg_offset DESC, msg_partition DESC) = 1
