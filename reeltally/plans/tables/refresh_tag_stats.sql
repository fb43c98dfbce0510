SELECT tag, count(*) FILTER (t.is_stored AND r.is_stored) AS earlier_count, count(*) AS rating_count,
    avg(rating) AS avg_rating
FROM (
    SELECT movie_id, tag, true AS is_stored FROM usable_tags
    UNION ALL SELECT movie_id, tag, false FROM decoded_tags
) t
JOIN (
    SELECT movie_id, rating, true AS is_stored FROM usable_ratings
    UNION ALL SELECT movie_id, rating, false FROM decoded_ratings
) r USING (movie_id)
GROUP BY tag HAVING count(*) > 10
