SELECT session_date, traffic_source_type, device_type, is_repeat_session, count(*) AS sessions,
    count(*) FILTER (views = 1) AS bounced_sessions,
    count(*) FILTER (views > 1) AS engaged_sessions,
    sum(views)::BIGINT AS pageviews, sum(sales)::BIGINT AS orders,
    count(*) FILTER (sales > 0) AS converted_sessions
FROM visits GROUP BY ALL
