SELECT user_id, min(created_at) AS first_seen_at,
    first(traffic_source_type ORDER BY created_at NULLS LAST, website_session_id)
        AS traffic_source_type,
    count(*) AS sessions, sum(sales)::BIGINT AS orders, sum(revenue)::DECIMAL(20, 2) AS revenue_usd,
    sum(refunded)::DECIMAL(20, 2) AS refunds_usd,
    sum(profit - refunded)::DECIMAL(20, 2) AS lifetime_value_usd
FROM visits WHERE user_id IS NOT NULL GROUP BY user_id
