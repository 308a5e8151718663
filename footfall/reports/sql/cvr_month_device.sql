SELECT month_start, device_type, count(*) AS sessions, sum(sales)::BIGINT AS orders,
    100 * avg(sales) AS conversion_rate_pct
FROM visits WHERE created_at IS NOT NULL GROUP BY ALL
