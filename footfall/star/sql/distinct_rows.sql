-- Shared by all statements: labelled rows, distinct rows, and one row per visit.
session_rows AS (
    SELECT * REPLACE (lower(device_type) AS device_type),
        created_at::DATE AS session_date,
        date_trunc('month', created_at)::DATE AS month_start,
        coalesce(utm_source IN ('gsearch', 'bsearch') AND utm_campaign IS NOT NULL, false)
            AS paid_search,
        CASE WHEN utm_source IS NULL THEN if(http_referer IS NULL, 'direct', 'organic_search')
            WHEN paid_search THEN 'paid_' || utm_source
            ELSE if(utm_source = 'socialbook', 'paid_social', 'other') END AS traffic_source_type
    FROM website_sessions
),
view_rows AS (
    SELECT *,
        CASE WHEN pageview_url = '/home' THEN 'home'
            WHEN contains(pageview_url, 'lander') THEN 'lander'
            WHEN contains(pageview_url, 'products') THEN 'product'
            WHEN contains(pageview_url, 'cart') THEN 'cart'
            WHEN contains(pageview_url, 'shipping') THEN 'shipping'
            WHEN contains(pageview_url, 'billing') THEN 'billing'
            WHEN contains(pageview_url, 'thank-you') THEN 'thank_you'
            ELSE 'other' END AS page_type
    FROM website_pageviews
),
distinct_sessions AS (SELECT DISTINCT * FROM session_rows),
distinct_views AS (
    SELECT *, row_number() OVER (
        PARTITION BY website_session_id ORDER BY created_at NULLS LAST, website_pageview_id
    ) AS place
    FROM (SELECT DISTINCT * FROM view_rows)
),
distinct_orders AS (SELECT DISTINCT * FROM shop_orders),
distinct_items AS (SELECT DISTINCT * FROM order_items),
distinct_refunds AS (SELECT DISTINCT * FROM order_item_refunds),
distinct_products AS (SELECT DISTINCT * FROM products),
calendar AS (
    SELECT day::DATE AS full_date
    FROM generate_series(DATE '2012-01-01', DATE '2016-12-31', INTERVAL 1 DAY) AS days(day)
),
visits AS (
    SELECT s.*, v.landing_url,
        coalesce(v.views, 0) AS views,
        coalesce(v.seconds, 0) AS seconds,
        coalesce(v.page_types, []) AS page_types,
        coalesce(o.sales, 0) AS sales,
        coalesce(o.revenue, 0) AS revenue,
        coalesce(o.profit, 0) AS profit,
        coalesce(r.refunded, 0) AS refunded
    FROM distinct_sessions s
    LEFT JOIN (
        SELECT website_session_id, count(*) AS views, list(DISTINCT page_type) AS page_types,
            max(pageview_url) FILTER (place = 1) AS landing_url,
            (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 AS seconds
        FROM distinct_views GROUP BY ALL
    ) v USING (website_session_id)
    LEFT JOIN (
        SELECT website_session_id, count(*) AS sales, sum(price_usd) AS revenue,
            sum(price_usd - cogs_usd) AS profit
        FROM distinct_orders GROUP BY ALL
    ) o USING (website_session_id)
    LEFT JOIN (
        SELECT website_session_id, sum(refund_amount_usd) AS refunded
        FROM distinct_refunds JOIN distinct_orders USING (order_id) GROUP BY ALL
    ) r USING (website_session_id)
),
funnel_stages(stage_order, stage, page_type) AS (VALUES
    (1, 'Entry', NULL), (2, 'Product Page', 'product'), (3, 'Cart', 'cart'),
    (4, 'Shipping', 'shipping'), (5, 'Billing', 'billing'), (6, 'Converted', NULL)
),
stages_reached AS (
    SELECT traffic_source_type, unnest([1, 2, 3, 4, 5, 6]) AS stage_order,
        unnest([true, 'product' IN page_types, 'cart' IN page_types, 'shipping' IN page_types,
            'billing' IN page_types, sales > 0]) AS reached
    FROM visits
),
raw_table_names(table_name, key_name) AS (VALUES
    ('website_sessions', 'website_session_id'), ('website_pageviews', 'website_pageview_id'),
    ('shop_orders', 'order_id'), ('order_items', 'order_item_id'),
    ('order_item_refunds', 'order_item_refund_id'), ('products', 'product_id')
),
raw_rows(table_name, id, created_at, usd) AS (
    SELECT 'website_sessions', website_session_id, created_at, NULL::DECIMAL(11, 2)
    FROM website_sessions
    UNION ALL SELECT 'website_pageviews', website_pageview_id, created_at, NULL
    FROM website_pageviews
    UNION ALL SELECT 'shop_orders', order_id, created_at, price_usd - cogs_usd FROM shop_orders
    UNION ALL SELECT 'order_items', order_item_id, created_at, price_usd - cogs_usd FROM order_items
    UNION ALL SELECT 'products', product_id, created_at, NULL FROM products
    UNION ALL SELECT 'order_item_refunds', order_item_refund_id, created_at, refund_amount_usd
    FROM order_item_refunds
),
raw_nulls(table_name, column_name, null_rows) AS (
    UNPIVOT (
        SELECT 'website_sessions' AS t, count(*) - count(COLUMNS(*)) FROM website_sessions
        UNION ALL BY NAME
        SELECT 'website_pageviews' AS t, count(*) - count(COLUMNS(*)) FROM website_pageviews
        UNION ALL BY NAME
        SELECT 'shop_orders' AS t, count(*) - count(COLUMNS(*)) FROM shop_orders
        UNION ALL BY NAME
        SELECT 'order_items' AS t, count(*) - count(COLUMNS(*)) FROM order_items
        UNION ALL BY NAME
        SELECT 'order_item_refunds' AS t, count(*) - count(COLUMNS(*)) FROM order_item_refunds
        UNION ALL BY NAME
        SELECT 'products' AS t, count(*) - count(COLUMNS(*)) FROM products
    ) ON COLUMNS(* EXCLUDE t)
),
star_table_names(star_table, table_name) AS (VALUES
    ('fact_website_sessions', 'website_sessions'), ('fact_pageviews', 'website_pageviews'),
    ('fact_orders', 'shop_orders'), ('fact_order_items', 'order_items'),
    ('fact_refunds', 'order_item_refunds'), ('dim_product', 'products')
)
