SELECT order_id, website_session_id, user_id,
    strftime(created_at, '%Y%m%d')::INTEGER AS order_date_key, created_at AS order_created_at,
    primary_product_id, items_purchased, price_usd AS order_revenue_usd, cogs_usd AS order_cogs_usd,
    (price_usd - cogs_usd)::DECIMAL(11, 2) AS order_profit_usd
FROM shop_orders
