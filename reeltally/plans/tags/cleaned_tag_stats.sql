SELECT tag, count(DISTINCT movie_id) AS movie_count, count(*) AS rating_count, avg(rating) AS avg_rating
FROM (SELECT DISTINCT movie_id, trim(regexp_replace(lower(tag), '[ \t\r\n]+', ' ', 'g'), ' ') AS tag FROM usable_tags)
JOIN finite_ratings USING (movie_id)
WHERE tag <> ''
GROUP BY tag HAVING count(*) > 10
