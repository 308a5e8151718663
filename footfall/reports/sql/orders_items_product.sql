SELECT order_item_id, order_id, product_id, product_name, website_session_id, session_date,
    traffic_source_type, device_type, i.price_usd AS item_revenue_usd,
    (i.price_usd - i.cogs_usd)::DECIMAL(11, 2) AS item_profit_usd
FROM distinct_items i
LEFT JOIN distinct_products USING (product_id)
LEFT JOIN distinct_orders USING (order_id)
LEFT JOIN distinct_sessions USING (website_session_id)
