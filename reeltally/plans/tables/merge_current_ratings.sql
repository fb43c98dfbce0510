SELECT user_id, movie_id, rating, event_epoch,
    CASE
        WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM (
    SELECT user_id, movie_id, rating, event_epoch, true AS is_stored FROM usable_ratings
    UNION ALL SELECT user_id, movie_id, rating, event_epoch, false FROM decoded_ratings
)
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY event_epoch DESC NULLS LAST, rating DESC, is_stored DESC
) = 1
