SELECT ['Night', 'Morning', 'Afternoon', 'Evening'][hour(created_at) // 6 + 1] AS hour_period,
    (hour(created_at) // 6 + 1)::INTEGER AS sort_order, count(*) AS sessions,
    sum(sales)::BIGINT AS orders, 100 * avg(sales) AS conversion_rate_pct
FROM visits WHERE created_at IS NOT NULL GROUP BY ALL
