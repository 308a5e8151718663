SELECT order_item_id, order_id, product_id,
    strftime(created_at, '%Y%m%d')::INTEGER AS order_item_date_key,
    created_at AS order_item_created_at, is_primary_item, price_usd AS item_revenue_usd,
    cogs_usd AS item_cogs_usd, (price_usd - cogs_usd)::DECIMAL(11, 2) AS item_profit_usd
FROM order_items
