SELECT sales > 0 AS converted, count(*) AS sessions, sum(views)::BIGINT AS pageviews,
    avg(views) AS avg_pageviews
FROM visits GROUP BY ALL
