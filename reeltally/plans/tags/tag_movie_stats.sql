SELECT tag, movie_id, tag_uses, count(*) AS rating_count, avg(rating) AS avg_rating
FROM (SELECT *, count(*) OVER (PARTITION BY tag, movie_id) AS tag_uses FROM usable_tags)
JOIN usable_ratings USING (movie_id)
GROUP BY tag, movie_id, tag_uses
