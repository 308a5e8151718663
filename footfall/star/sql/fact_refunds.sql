SELECT order_item_refund_id, order_item_id, order_id,
    strftime(created_at, '%Y%m%d')::INTEGER AS refund_date_key, created_at AS refund_created_at,
    refund_amount_usd
FROM order_item_refunds
