SELECT website_session_id, count(*) FILTER (page_type = 'cart') AS cart_views,
    max(created_at) FILTER (page_type = 'cart') AS last_cart_at,
    bool_or(page_type = 'billing') AS reached_billing
FROM distinct_views ANTI JOIN shop_orders USING (website_session_id)
WHERE website_session_id IS NOT NULL GROUP BY ALL HAVING cart_views > 0
