SELECT movie_id, month_start, count(*) AS rating_count, avg(rating) AS avg_rating,
    CAST(sum(count(*)) OVER so_far AS BIGINT) AS running_count,
    sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS running_avg
FROM (SELECT *, CAST(date_trunc('month', event_day) AS DATE) AS month_start FROM dated_ratings)
GROUP BY movie_id, month_start
WINDOW so_far AS (PARTITION BY movie_id ORDER BY month_start)
