SELECT traffic_source_type, count(*) AS sessions, count(*) FILTER (views > 1) AS engaged_sessions,
    100 * avg((views > 1)::INTEGER) AS engagement_rate_pct, avg(seconds) AS avg_session_seconds,
    avg(views) AS pageviews_per_session
FROM visits GROUP BY ALL
