WITH cells AS (
    SELECT 'movies' AS table_name, unnest(['movie_id', 'title', 'genres']) AS column_name,
        unnest([movie_id::VARCHAR, title, genres]) AS cell
    FROM movies
    UNION ALL
    SELECT 'ratings', unnest(['user_id', 'movie_id', 'rating', 'event_epoch']),
        unnest([user_id::VARCHAR, movie_id::VARCHAR, if(rating = 0, 0, rating)::VARCHAR, event_epoch::VARCHAR])
    FROM ratings
    UNION ALL
    SELECT 'movie_tags', unnest(['user_id', 'movie_id', 'tag', 'event_epoch']),
        unnest([user_id::VARCHAR, movie_id::VARCHAR, tag, event_epoch::VARCHAR])
    FROM movie_tags
),
names AS (
    SELECT 'movies' AS table_name, unnest(['movie_id', 'title', 'genres']) AS column_name
    UNION ALL SELECT 'ratings', unnest(['user_id', 'movie_id', 'rating', 'event_epoch'])
    UNION ALL SELECT 'movie_tags', unnest(['user_id', 'movie_id', 'tag', 'event_epoch'])
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count,
    count(*) FILTER (cell = '' OR column_name = 'rating' AND cell = 'nan') AS void_count,
    count(DISTINCT cell) AS distinct_count
FROM names LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
