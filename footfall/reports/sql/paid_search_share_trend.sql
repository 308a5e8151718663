WITH months AS (
    SELECT month_start, count(*) AS sessions, count(*) FILTER (paid_search) AS paid_search_sessions,
        100 * avg(paid_search::INTEGER) AS share_pct
    FROM distinct_sessions WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT c.*, c.share_pct - m.share_pct AS mom_points, c.share_pct - y.share_pct AS yoy_points
FROM months c
LEFT JOIN months m ON m.month_start = c.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.month_start = c.month_start - INTERVAL 1 YEAR
