WITH bought AS (
    SELECT website_session_id, product_name,
        count(DISTINCT i.order_id) AS baskets, count(*) AS units,
        sum(i.price_usd) AS takings, sum(i.price_usd - i.cogs_usd) AS margin, sum(back) AS paid_back
    FROM distinct_items i
    JOIN distinct_orders USING (order_id)
    LEFT JOIN distinct_products USING (product_id)
    LEFT JOIN (
        SELECT order_item_id, sum(refund_amount_usd) AS back FROM distinct_refunds GROUP BY ALL
    ) USING (order_item_id)
    GROUP BY ALL
)
SELECT year(created_at)::INTEGER AS session_year, traffic_source_type, product_name,
    count(*) AS sessions, count(DISTINCT user_id) AS users, avg(views) AS pageviews_per_session,
    sum(baskets)::BIGINT AS orders, sum(units)::BIGINT AS order_items,
    coalesce(sum(takings), 0)::DECIMAL(20, 2) AS revenue_usd,
    coalesce(sum(margin), 0)::DECIMAL(20, 2) AS profit_usd,
    coalesce(sum(paid_back), 0)::DECIMAL(20, 2) AS refunds_usd
FROM visits JOIN bought USING (website_session_id) GROUP BY ALL
