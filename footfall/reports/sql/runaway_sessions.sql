SELECT website_session_id, count(*) AS pageviews,
    coalesce(epoch_us(max(created_at)) - epoch_us(min(created_at)), 0) / 1e6 AS span_seconds,
    count(DISTINCT pageview_url) AS distinct_urls, max(in_minute) AS peak_views_per_minute
FROM (
    SELECT *,
        count(created_at) OVER (PARTITION BY website_session_id, date_trunc('minute', created_at))
        AS in_minute
    FROM distinct_views WHERE website_session_id IS NOT NULL
)
GROUP BY ALL HAVING pageviews > 25 OR span_seconds > 14400
