SELECT * FROM (
    SELECT order_item_refund_id,
        unnest(if(i.order_item_id IS NULL, ['unknown_item'], [
            if(r.order_id <> i.order_id, 'wrong_order', NULL),
            if(r.created_at < i.created_at, 'before_sale', NULL),
            if(r.together > i.price_usd, 'over_refund', NULL)
        ])) AS problem,
        r.order_item_id, refund_amount_usd
    FROM (
        SELECT *, sum(refund_amount_usd) OVER (PARTITION BY order_item_id) AS together
        FROM distinct_refunds
    ) r LEFT JOIN distinct_items i ON r.order_item_id = i.order_item_id
)
WHERE problem IS NOT NULL
