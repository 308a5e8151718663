WITH members AS (
    SELECT *, min(month_start) OVER (PARTITION BY user_id) AS cohort_month
    FROM distinct_sessions WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
    cohort_users, count(DISTINCT user_id) AS active_users, count(*) AS sessions,
    100 * active_users / cohort_users AS retention_pct
FROM members
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM members GROUP BY ALL)
    USING (cohort_month)
GROUP BY 1, 2, 3
