SELECT topic, user_id, movie_id, title, genres, rating, tag, event_epoch
FROM (
    SELECT 'movies' AS topic, movie_id, coalesce(title, '') AS title, coalesce(genres, '') AS genres
    FROM movies WHERE movie_id IS NOT NULL
    UNION ALL BY NAME SELECT 'ratings' AS topic, * FROM usable_ratings
    UNION ALL BY NAME SELECT 'tags' AS topic, * FROM usable_tags
)
