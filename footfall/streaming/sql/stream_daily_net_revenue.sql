SELECT created_at::DATE AS booking_date, count(order_id) AS orders, count(refund_id) AS refunds,
    coalesce(sum(price_usd), 0)::DECIMAL(20, 2) AS revenue_usd,
    coalesce(sum(refund_amount_usd), 0)::DECIMAL(20, 2) AS refunds_usd,
    (revenue_usd - refunds_usd)::DECIMAL(20, 2) AS net_revenue_usd
FROM (
    SELECT order_id, created_at, price_usd FROM distinct_orders
    UNION ALL BY NAME
    SELECT order_item_refund_id AS refund_id, created_at, refund_amount_usd FROM distinct_refunds
)
GROUP BY booking_date
