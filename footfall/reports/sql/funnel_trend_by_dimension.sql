WITH members AS (
    SELECT month_start, page_types, sales,
        unnest(['traffic_source_type', 'device_type', 'is_repeat_session']) AS dimension,
        unnest([traffic_source_type, device_type, is_repeat_session::VARCHAR]) AS member
    FROM visits WHERE created_at IS NOT NULL
),
volumes AS (
    SELECT dimension, member, month_start, stage_order, stage,
        count(*) FILTER (stage = 'Entry' OR list_contains(page_types, page_type)
            OR stage = 'Converted' AND sales > 0) AS sessions
    FROM members, funnel_stages GROUP BY ALL
),
rates AS (
    SELECT *, 100 * sessions / nullif(lag(sessions) OVER stages, 0) AS step_rate_pct,
        100 - step_rate_pct AS drop_off_pct
    FROM volumes WINDOW stages AS (PARTITION BY dimension, member, month_start ORDER BY stage_order)
)
SELECT c.*, m.sessions AS previous_month_sessions, y.sessions AS prior_year_sessions,
    100 * (c.sessions - m.sessions) / nullif(m.sessions, 0) AS mom_pct,
    100 * (c.sessions - y.sessions) / nullif(y.sessions, 0) AS py_pct,
    m.drop_off_pct AS previous_month_drop_off_pct, y.drop_off_pct AS prior_year_drop_off_pct
FROM rates c
LEFT JOIN rates m ON m.dimension = c.dimension AND m.member IS NOT DISTINCT FROM c.member
    AND m.stage = c.stage AND m.month_start = c.month_start - INTERVAL 1 MONTH
LEFT JOIN rates y ON y.dimension = c.dimension AND y.member IS NOT DISTINCT FROM c.member
    AND y.stage = c.stage AND y.month_start = c.month_start - INTERVAL 1 YEAR
