SELECT user_id, movie_id, tag, event_epoch FROM usable_tags WHERE tag IN (SELECT tag FROM stored_worst_tags)
