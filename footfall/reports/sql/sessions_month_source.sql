SELECT month_start, traffic_source_type, count(*) AS sessions
FROM distinct_sessions WHERE created_at IS NOT NULL GROUP BY ALL
