SELECT traffic_source_type, count(*) AS sessions, sum(sales)::BIGINT AS orders,
    count(*) FILTER (views = 1) AS bounced_sessions, 100 * avg(sales) AS conversion_rate_pct,
    100 * avg((views = 1)::INTEGER) AS bounce_rate_pct
FROM visits GROUP BY ALL
