WITH winners AS (
    SELECT line_id, file_name, v, try_cast(v[1] AS BIGINT) AS id
    FROM parsed_lines WHERE reason IS NULL AND id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY file_name, id)
),
sessions_now AS (
    FROM (FROM website_sessions UNION ALL BY NAME FROM uploaded_sessions)
    WHERE website_session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY website_session_id ORDER BY line_id DESC NULLS LAST) = 1
),
views_now AS (
    FROM (FROM website_pageviews UNION ALL BY NAME FROM uploaded_pageviews)
    WHERE website_pageview_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY website_pageview_id ORDER BY line_id DESC NULLS LAST) = 1
),
orders_now AS (
    FROM (FROM shop_orders UNION ALL BY NAME FROM uploaded_orders) WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC NULLS LAST) = 1
),
order_parts(order_id, items, refunded) AS (
    SELECT order_id, 1, 0 FROM distinct_items
    WHERE order_item_id NOT IN (SELECT id FROM winners WHERE file_name = 'order_items.csv')
    UNION ALL SELECT try_cast(v[3] AS BIGINT), 1, 0 FROM winners WHERE file_name = 'order_items.csv'
    UNION ALL SELECT order_id, 0, refund_amount_usd FROM distinct_refunds
    WHERE order_item_refund_id NOT IN (
        SELECT id FROM winners WHERE file_name = 'order_item_refunds.csv')
    UNION ALL SELECT try_cast(v[4] AS BIGINT), 0, try_cast(v[5] AS DECIMAL(10, 2))
    FROM winners WHERE file_name = 'order_item_refunds.csv'
),
sales AS (
    SELECT website_session_id, count(*) AS placed, sum(items) AS items, sum(price_usd) AS revenue,
        sum(refunded) AS refunded
    FROM orders_now
    LEFT JOIN (
        SELECT order_id, sum(items) AS items, sum(refunded) AS refunded
        FROM order_parts GROUP BY ALL
    ) USING (order_id)
    GROUP BY ALL
)
SELECT created_at::DATE AS session_date,
    CASE WHEN utm_source IS NULL THEN if(http_referer IS NULL, 'direct', 'organic_search')
        WHEN utm_source IN ('gsearch', 'bsearch') AND utm_campaign IS NOT NULL
            THEN 'paid_' || utm_source
        ELSE if(utm_source = 'socialbook', 'paid_social', 'other') END AS traffic_source_type,
    lower(device_type) AS device_type, count(*) AS sessions,
    count(*) FILTER (views = 1) AS bounced_sessions,
    coalesce(sum(views), 0)::BIGINT AS pageviews, coalesce(sum(placed), 0)::BIGINT AS orders,
    coalesce(sum(items), 0)::BIGINT AS order_items,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue_usd,
    coalesce(sum(refunded), 0)::DECIMAL(20, 2) AS refunds_usd
FROM sessions_now
LEFT JOIN (SELECT website_session_id, count(*) AS views FROM views_now GROUP BY ALL)
    USING (website_session_id)
LEFT JOIN sales USING (website_session_id)
GROUP BY 1, 2, 3
