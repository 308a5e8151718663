SELECT traffic_source_type, count(*) AS sessions,
    100 * avg((m = 1)::INTEGER) AS jan_pct, 100 * avg((m = 2)::INTEGER) AS feb_pct,
    100 * avg((m = 3)::INTEGER) AS mar_pct, 100 * avg((m = 4)::INTEGER) AS apr_pct,
    100 * avg((m = 5)::INTEGER) AS may_pct, 100 * avg((m = 6)::INTEGER) AS jun_pct,
    100 * avg((m = 7)::INTEGER) AS jul_pct, 100 * avg((m = 8)::INTEGER) AS aug_pct,
    100 * avg((m = 9)::INTEGER) AS sep_pct, 100 * avg((m = 10)::INTEGER) AS oct_pct,
    100 * avg((m = 11)::INTEGER) AS nov_pct, 100 * avg((m = 12)::INTEGER) AS dec_pct
FROM (SELECT *, month(created_at) AS m FROM distinct_sessions WHERE created_at IS NOT NULL)
GROUP BY ALL
