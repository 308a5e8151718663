SELECT order_id, website_session_id, price_usd AS order_revenue_usd, session_date,
    traffic_source_type, (epoch_us(o.created_at) - epoch_us(s.created_at)) / 1e6 AS seconds_to_order
FROM distinct_orders o LEFT JOIN distinct_sessions s USING (website_session_id)
