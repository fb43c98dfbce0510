SELECT DISTINCT user_id, movie_id, rating, event_epoch FROM decoded_ratings
