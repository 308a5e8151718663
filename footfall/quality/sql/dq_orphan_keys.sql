WITH links(child_table, child_column, used, known) AS (
    SELECT 'website_pageviews', 'website_session_id', list(website_session_id),
        (SELECT list(website_session_id) FROM website_sessions) FROM website_pageviews
    UNION ALL SELECT 'shop_orders', 'website_session_id', list(website_session_id),
        (SELECT list(website_session_id) FROM website_sessions) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'user_id', list(user_id),
        (SELECT list(user_id) FROM website_sessions) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'primary_product_id', list(primary_product_id),
        (SELECT list(product_id) FROM products) FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_id', list(order_id),
        (SELECT list(order_id) FROM shop_orders) FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', list(product_id),
        (SELECT list(product_id) FROM products) FROM order_items
    UNION ALL SELECT 'order_item_refunds', 'order_id', list(order_id),
        (SELECT list(order_id) FROM shop_orders) FROM order_item_refunds
    UNION ALL SELECT 'order_item_refunds', 'order_item_id', list(order_item_id),
        (SELECT list(order_item_id) FROM order_items) FROM order_item_refunds
),
orphans AS (
    FROM (SELECT child_table, child_column, unnest(used) AS value FROM links)
    ANTI JOIN (SELECT child_table, child_column, unnest(known) AS value FROM links)
        USING (child_table, child_column, value)
)
SELECT child_table, child_column, child_rows, null_rows,
    count(value) AS orphan_rows, count(DISTINCT value) AS orphan_values
FROM (
    SELECT child_table, child_column, coalesce(len(used), 0) AS child_rows,
        coalesce(len(used) - list_count(used), 0) AS null_rows
    FROM links
) LEFT JOIN orphans USING (child_table, child_column)
GROUP BY ALL
