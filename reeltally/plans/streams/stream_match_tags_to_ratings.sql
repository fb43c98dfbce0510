SELECT t.msg_partition AS tag_partition, t.msg_offset AS tag_offset,
    r.msg_partition AS rating_partition, r.msg_offset AS rating_offset,
    user_id, movie_id, tag, rating, t.event_epoch - r.event_epoch AS lag_seconds
FROM decoded_tags t JOIN dated_decoded_ratings r USING (user_id, movie_id)
WHERE t.event_epoch BETWEEN greatest(1, r.event_epoch - 3600) AND least(4102444799, r.event_epoch + 3600)
