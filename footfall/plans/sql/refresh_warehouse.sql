WITH loaded AS (
    SELECT line_id FROM parsed_lines
    QUALIFY count(reason) OVER (PARTITION BY upload_id, file_name) = 0
)
SELECT
    CASE WHEN utm_source IS NULL THEN if(http_referer IS NULL, 'direct', 'organic_search')
        WHEN utm_source IN ('gsearch', 'bsearch') AND utm_campaign IS NOT NULL
            THEN 'paid_' || utm_source
        ELSE if(utm_source = 'socialbook', 'paid_social', 'other') END AS traffic_source_type,
    count(DISTINCT website_session_id) AS sessions,
    count(DISTINCT website_pageview_id) AS pageviews,
    count(DISTINCT order_id) AS orders,
    floor(10000 * orders / sessions + 0.5) / 100 AS conversion_rate_pct
FROM (FROM uploaded_sessions SEMI JOIN loaded USING (line_id) WHERE website_session_id IS NOT NULL)
LEFT JOIN (FROM uploaded_pageviews SEMI JOIN loaded USING (line_id)) USING (website_session_id)
LEFT JOIN (FROM uploaded_orders SEMI JOIN loaded USING (line_id)) USING (website_session_id)
GROUP BY 1
