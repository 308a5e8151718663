SELECT traffic_source_type,
    count(*) FILTER (device_type = 'desktop') AS desktop_sessions,
    count(*) FILTER (device_type = 'mobile') AS mobile_sessions,
    100 * avg(sales) FILTER (device_type = 'desktop') AS desktop_cvr_pct,
    100 * avg(sales) FILTER (device_type = 'mobile') AS mobile_cvr_pct,
    100 * avg(sales) AS total_cvr_pct
FROM visits GROUP BY ALL
