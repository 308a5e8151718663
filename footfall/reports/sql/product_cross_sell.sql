SELECT primary_product_id, product_id AS addon_product_id, primary_orders,
    count(DISTINCT order_id) AS orders_with_addon, count(*) AS addon_units,
    coalesce(sum(i.price_usd), 0)::DECIMAL(20, 2) AS addon_revenue_usd,
    100 * orders_with_addon / primary_orders AS attach_rate_pct
FROM (
    SELECT *, count(*) OVER (PARTITION BY primary_product_id) AS primary_orders FROM distinct_orders
)
JOIN distinct_items i USING (order_id)
WHERE primary_product_id IS NOT NULL AND is_primary_item = 0 AND product_id IS NOT NULL
GROUP BY 1, 2, 3
