SELECT if(landing_url = '/home', 'Home', 'Lander ' || right(landing_url, 1)) AS entry_page,
    count(*) AS sessions, sum(sales)::BIGINT AS orders, 100 * avg(sales) AS conversion_rate_pct,
    100 * avg((views = 1)::INTEGER) AS bounce_rate_pct
FROM visits WHERE regexp_full_match(landing_url, '/home|/lander-[1-5]') GROUP BY ALL
