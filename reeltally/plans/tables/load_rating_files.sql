SELECT file_name, line_no, user_id, movie_id, rating, event_epoch
FROM accepted WHERE origin = 'files' AND topic = 'ratings'
