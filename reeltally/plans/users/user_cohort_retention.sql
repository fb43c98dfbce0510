WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM (
        SELECT user_id, CAST(date_trunc('month', min(event_day)) AS DATE) AS cohort_month
        FROM dated_ratings WHERE user_id IS NOT NULL GROUP BY user_id
    )
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, event_day) AS INTEGER) AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_users, count(DISTINCT user_id) / cohort_users AS retention
FROM dated_ratings JOIN cohorts USING (user_id)
GROUP BY cohort_month, months_since, cohort_users
