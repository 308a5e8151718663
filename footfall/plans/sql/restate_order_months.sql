WITH winners AS (
    SELECT * EXCLUDE line_id FROM uploaded_orders WHERE order_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id)
)
SELECT date_trunc('month', created_at)::DATE AS month_start, count(*) AS orders,
    count(*) FILTER (uploaded) AS uploaded_orders,
    coalesce(sum(price_usd), 0)::DECIMAL(20, 2) AS revenue_usd,
    coalesce(sum(price_usd - cogs_usd), 0)::DECIMAL(20, 2) AS profit_usd
FROM (
    SELECT *, true AS uploaded FROM winners
    UNION ALL SELECT *, false FROM distinct_orders ANTI JOIN winners USING (order_id)
)
GROUP BY ALL
