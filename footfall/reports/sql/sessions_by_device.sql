SELECT device_type, count(*) AS sessions, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM distinct_sessions GROUP BY device_type
