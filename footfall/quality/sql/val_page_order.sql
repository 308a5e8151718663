SELECT website_session_id, pageview_url, row_number() OVER visit AS page_order,
    (page_order = 1)::INTEGER AS is_first_pageview
FROM view_rows WHERE website_session_id IS NOT NULL
WINDOW visit AS (
    PARTITION BY website_session_id ORDER BY created_at NULLS LAST, website_pageview_id)
QUALIFY dense_rank() OVER (ORDER BY website_session_id) <= 3
