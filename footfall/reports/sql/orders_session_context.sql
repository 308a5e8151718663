SELECT order_id, o.created_at AS order_created_at, website_session_id, session_date,
    traffic_source_type, device_type, price_usd AS order_revenue_usd,
    (price_usd - cogs_usd)::DECIMAL(11, 2) AS order_profit_usd
FROM distinct_orders o LEFT JOIN distinct_sessions USING (website_session_id)
