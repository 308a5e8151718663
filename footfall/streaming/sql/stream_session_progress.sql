SELECT website_session_id, count(*) AS pageviews, min(created_at) AS first_view_at,
    max(created_at) AS last_view_at, max(pageview_url) FILTER (place = 1) AS landing_url,
    coalesce(arg_max(page_type,
        list_position(['product', 'cart', 'shipping', 'billing', 'thank_you'], page_type)), 'entry')
        AS furthest_page
FROM distinct_views WHERE website_session_id IS NOT NULL GROUP BY ALL
