SELECT website_pageview_id, website_session_id,
    strftime(created_at, '%Y%m%d')::INTEGER AS pageview_date_key, created_at AS pageview_created_at,
    pageview_url, page_type, row_number() OVER visit AS page_order,
    (page_order = 1)::INTEGER AS is_first_pageview
FROM view_rows
WINDOW visit AS (
    PARTITION BY website_session_id ORDER BY created_at NULLS LAST, website_pageview_id)
