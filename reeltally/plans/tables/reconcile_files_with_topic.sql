WITH judged AS (
    SELECT l.file_name, count(r.movie_id) AS matches
    FROM (SELECT * FROM accepted WHERE origin = 'files' AND topic = 'ratings') l
    LEFT JOIN decoded_ratings r
        ON l.user_id IS NOT DISTINCT FROM r.user_id AND l.movie_id = r.movie_id
        AND l.rating = r.rating AND l.event_epoch IS NOT DISTINCT FROM r.event_epoch
    GROUP BY l.file_name, l.line_no
)
SELECT file_name, count(matches) AS valid_rows, count(*) FILTER (matches = 0) AS missing_rows,
    count(*) FILTER (matches = 1) AS found_once, count(*) FILTER (matches > 1) AS found_repeatedly
FROM (SELECT DISTINCT file_name FROM rating_lines) LEFT JOIN judged USING (file_name)
GROUP BY file_name
