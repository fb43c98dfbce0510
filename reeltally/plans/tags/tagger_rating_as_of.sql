SELECT t.*, last_given.*
FROM usable_tags t
LEFT JOIN LATERAL (
    SELECT r.rating, r.event_epoch AS rated_epoch FROM finite_ratings r
    WHERE r.user_id = t.user_id AND r.movie_id = t.movie_id AND r.event_epoch <= t.event_epoch
    ORDER BY r.event_epoch DESC, r.rating DESC LIMIT 1
) last_given ON true
