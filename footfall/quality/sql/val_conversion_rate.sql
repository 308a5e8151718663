SELECT count(*) AS total_sessions, coalesce(sum(sales), 0)::BIGINT AS total_orders,
    floor(10000 * sum(sales) / count(*) + 0.5) / 100 AS conversion_rate_pct
FROM visits
