WITH expired AS (
    SELECT user_id FROM website_sessions GROUP BY ALL
    HAVING max(created_at) < TIMESTAMP '2013-05-01 00:00:00'
),
s AS (SELECT website_session_id FROM website_sessions WHERE user_id IN (FROM expired)),
o AS (
    SELECT order_id FROM shop_orders
    WHERE website_session_id IN (FROM s) OR user_id IN (FROM expired)
),
i AS (SELECT order_item_id FROM order_items WHERE order_id IN (FROM o)),
erased(table_name, id) AS (
    SELECT 'website_sessions', * FROM s
    UNION ALL SELECT 'shop_orders', * FROM o
    UNION ALL SELECT 'order_items', * FROM i
    UNION ALL SELECT 'website_pageviews', website_pageview_id FROM website_pageviews
    WHERE website_session_id IN (FROM s)
    UNION ALL SELECT 'order_item_refunds', order_item_refund_id FROM order_item_refunds
    WHERE order_id IN (FROM o) OR order_item_id IN (FROM i)
)
SELECT table_name, rows_before, count(id) AS rows_erased, rows_before - count(id) AS rows_after,
    count(DISTINCT id) AS ids_erased
FROM (
    SELECT table_name, count(id) AS rows_before
    FROM raw_table_names LEFT JOIN raw_rows USING (table_name)
    WHERE table_name <> 'products' GROUP BY ALL
)
LEFT JOIN erased USING (table_name)
GROUP BY table_name, rows_before
