WITH marked AS (
    SELECT *, event_epoch - lag(event_epoch) OVER (PARTITION BY user_id ORDER BY event_epoch) > 1800 AS follows_pause
    FROM dated_decoded_ratings WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY event_epoch) AS session_no FROM marked
)
SELECT user_id, min(event_epoch) AS start_epoch, max(event_epoch) AS end_epoch, count(*) AS rating_count,
    count(DISTINCT movie_id) AS movie_count
FROM numbered GROUP BY user_id, session_no
