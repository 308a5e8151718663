SELECT traffic_source_type AS old_source,
    if(utm_source = 'newsletter', 'email', traffic_source_type) AS new_source,
    count(*) AS sessions, sum(sales)::BIGINT AS orders,
    count(*) FILTER (views >= 2) AS old_engaged,
    count(*) FILTER (views >= 3 OR seconds >= 60) AS new_engaged,
    count(*) FILTER (views = 1) AS old_bounced,
    count(*) FILTER (views IN (1, 2) AND seconds < 60) AS new_bounced,
    count(*) FILTER ('product' IN page_types) AS old_reached_product,
    count(*) FILTER ('product' IN page_types OR saw_item) AS new_reached_product
FROM visits
LEFT JOIN (
    SELECT DISTINCT website_session_id, true AS saw_item
    FROM website_pageviews WHERE starts_with(pageview_url, '/item/')
) USING (website_session_id)
GROUP BY ALL
