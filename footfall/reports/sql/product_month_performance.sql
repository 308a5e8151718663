SELECT date_trunc('month', i.created_at)::DATE AS month_start, product_id, product_name,
    count(*) AS units, coalesce(sum(price_usd), 0)::DECIMAL(20, 2) AS revenue_usd,
    coalesce(sum(price_usd - cogs_usd), 0)::DECIMAL(20, 2) AS profit_usd,
    count(refunds) AS refunded_units, coalesce(sum(back), 0)::DECIMAL(20, 2) AS refunds_usd,
    100 * count(refunds) / count(*) AS refund_rate_pct
FROM distinct_items i
LEFT JOIN distinct_products USING (product_id)
LEFT JOIN (
    SELECT order_item_id, count(*) AS refunds, sum(refund_amount_usd) AS back
    FROM distinct_refunds GROUP BY ALL
) USING (order_item_id)
WHERE i.created_at IS NOT NULL GROUP BY ALL
