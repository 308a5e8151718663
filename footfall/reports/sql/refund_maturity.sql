WITH bookings AS (
    SELECT created_at FROM order_items UNION ALL SELECT created_at FROM order_item_refunds
),
waits AS (
    SELECT order_item_id, i.created_at::DATE AS sold_on,
        min(r.created_at::DATE - i.created_at::DATE) AS days
    FROM distinct_items i LEFT JOIN (
        SELECT order_item_id AS refunded_id, created_at FROM order_item_refunds
    ) r ON refunded_id = order_item_id AND r.created_at::DATE >= i.created_at::DATE
    WHERE i.created_at IS NOT NULL GROUP BY ALL
),
aged AS (
    SELECT *, (SELECT max(created_at)::DATE FROM bookings) - sold_on AS age FROM waits
)
SELECT date_trunc('month', sold_on)::DATE AS month_start, count(*) AS units,
    avg(if(days <= 7, 100, 0)) FILTER (age >= 7) AS refunded_7d_pct,
    avg(if(days <= 14, 100, 0)) FILTER (age >= 14) AS refunded_14d_pct,
    avg(if(days <= 30, 100, 0)) FILTER (age >= 30) AS refunded_30d_pct,
    avg(if(days <= 60, 100, 0)) FILTER (age >= 60) AS refunded_60d_pct
FROM aged GROUP BY month_start
