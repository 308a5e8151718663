SELECT page_type, count(*) AS pageviews, count(DISTINCT pageview_url) AS distinct_urls,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM distinct_views GROUP BY page_type
