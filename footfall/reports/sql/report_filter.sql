SELECT month_start, count(*) AS sessions, count(DISTINCT user_id) AS users,
    sum(views)::BIGINT AS pageviews, sum(sales)::BIGINT AS orders,
    coalesce(sum(items), 0)::BIGINT AS order_items, 100 * avg(sales) AS conversion_rate_pct
FROM visits
LEFT JOIN (
    SELECT website_session_id, count(*) AS items
    FROM distinct_items JOIN distinct_orders USING (order_id) GROUP BY ALL
) USING (website_session_id)
WHERE year(created_at) = 2014 AND paid_search AND device_type = 'desktop' AND is_repeat_session = 0
GROUP BY ALL
