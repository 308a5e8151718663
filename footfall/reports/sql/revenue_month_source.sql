SELECT month_start, traffic_source_type, count(*) AS sessions, sum(sales)::BIGINT AS orders,
    sum(revenue)::DECIMAL(20, 2) AS revenue_usd, sum(profit)::DECIMAL(20, 2) AS profit_usd,
    sum(refunded)::DECIMAL(20, 2) AS refunds_usd,
    sum(revenue - refunded)::DOUBLE / count(*) AS net_revenue_per_session
FROM visits WHERE created_at IS NOT NULL GROUP BY ALL
