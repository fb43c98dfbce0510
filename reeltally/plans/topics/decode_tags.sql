SELECT user_id, movie_id, tag, event_epoch FROM decoded_tags
