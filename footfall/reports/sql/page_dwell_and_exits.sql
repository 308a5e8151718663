SELECT a.pageview_url, count(*) AS pageviews, count(DISTINCT a.website_session_id) AS sessions,
    count(*) FILTER (a.place = 1) AS entries, count(*) FILTER (b.place IS NULL) AS exits,
    100 * avg((b.place IS NULL)::INTEGER) AS exit_rate_pct,
    avg(epoch_us(b.created_at) - epoch_us(a.created_at)) / 1e6 AS avg_seconds_on_page
FROM distinct_views a
LEFT JOIN distinct_views b ON a.website_session_id = b.website_session_id AND b.place = a.place + 1
WHERE a.website_session_id IS NOT NULL
GROUP BY ALL
