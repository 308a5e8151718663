SELECT date_trunc('month', created_at)::DATE AS month_start, count(*) AS pageviews,
    count(*) FILTER (delay > 60) AS over_minute, count(*) FILTER (delay > 3600) AS over_hour,
    count(*) FILTER (delay > 86400) AS over_day, max(delay) AS max_delay_seconds
FROM (
    SELECT created_at,
        (epoch_us(max(created_at) OVER (ORDER BY website_pageview_id)) - epoch_us(created_at)) / 1e6
            AS delay
    FROM distinct_views WHERE created_at IS NOT NULL
)
GROUP BY ALL
