SELECT DATE '2012-01-01' AS date_from, DATE '2016-12-31' AS date_to, 1827::BIGINT AS total_days,
    count(*) AS total_sessions,
    count(*) - count(*) FILTER (year(created_at) BETWEEN 2012 AND 2016)
        AS sessions_outside_calendar,
    (SELECT count(*) FROM distinct_views WHERE place = 1) AS first_pageviews,
    coalesce(sum(sales), 0)::BIGINT AS total_orders,
    floor(10000 * sum(sales) / count(*) + 0.5) / 100 AS conversion_rate_pct
FROM visits
