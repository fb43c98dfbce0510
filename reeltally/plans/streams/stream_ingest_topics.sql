SELECT topic, msg_partition, msg_offset, user_id, movie_id, title, genres, rating, tag, event_epoch
FROM accepted WHERE origin = 'topics'
