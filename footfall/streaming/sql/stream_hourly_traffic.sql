SELECT date_trunc('hour', created_at) AS hour_start, page_type, count(*) AS pageviews,
    count(DISTINCT website_session_id) AS sessions
FROM distinct_views WHERE created_at IS NOT NULL GROUP BY ALL
