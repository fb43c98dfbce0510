SELECT msg_key, msg_partition, user_id_text, movie_id_text, rating_text, timestamp_text
FROM published_lines WHERE topic = 'ratings'
