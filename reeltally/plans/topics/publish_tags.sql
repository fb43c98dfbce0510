SELECT msg_key, msg_partition,
    CAST(json_object(
        'userId', user_id_text, 'movieId', movie_id_text, 'tag', tag, 'timestamp', timestamp_text
    ) AS VARCHAR) AS msg_value,
    user_id_text, movie_id_text, tag, timestamp_text
FROM published_lines WHERE topic = 'tags'
