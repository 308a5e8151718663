SELECT grouping(session_year) = 1 AS all_years, grouping(traffic_source_type) = 1 AS all_sources,
    grouping(device_type) = 1 AS all_devices, session_year, traffic_source_type, device_type,
    count(*) AS sessions, count(DISTINCT user_id) AS users, sum(sales)::BIGINT AS orders,
    100 * avg(sales) AS conversion_rate_pct
FROM (SELECT *, year(created_at)::INTEGER AS session_year FROM visits)
GROUP BY CUBE (session_year, traffic_source_type, device_type) HAVING count(*) > 0
