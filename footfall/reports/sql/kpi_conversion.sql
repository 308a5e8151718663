SELECT count(*) AS sessions, coalesce(sum(sales), 0)::BIGINT AS orders,
    100 * avg(sales) AS conversion_rate_pct, 100 * avg((views = 1)::INTEGER) AS bounce_rate_pct,
    100 * avg(sales) FILTER (device_type = 'desktop') AS desktop_cvr_pct,
    100 * avg(sales) FILTER (device_type = 'mobile') AS mobile_cvr_pct
FROM visits
