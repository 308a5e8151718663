SELECT *, 100 * sessions / sum(sessions) OVER (PARTITION BY month_start) AS share_pct FROM (
    SELECT month_start,
        CASE is_repeat_session WHEN 0 THEN 'New Session' WHEN 1 THEN 'Repeat Session' END
            AS session_type,
        count(*) AS sessions
    FROM distinct_sessions WHERE created_at IS NOT NULL GROUP BY ALL
)
