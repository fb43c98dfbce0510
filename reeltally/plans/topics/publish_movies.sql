SELECT msg_key, msg_partition,
    CAST(json_object('movieId', movie_id_text, 'title', title, 'genres', genres) AS VARCHAR) AS msg_value,
    movie_id_text, title, genres
FROM published_lines WHERE topic = 'movies'
