SELECT full_date, isodow(full_date) > 5 AS is_weekend, count(website_session_id) AS sessions,
    coalesce(sum(sales), 0)::BIGINT AS orders, 100 * avg(sales) AS conversion_rate_pct
FROM calendar LEFT JOIN visits ON session_date = full_date GROUP BY ALL
