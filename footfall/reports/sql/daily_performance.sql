SELECT strftime(created_at, '%a') AS day_name, isodow(created_at)::INTEGER AS day_sort_order,
    count(*) AS sessions, sum(sales)::BIGINT AS orders,
    100 * count(*) FILTER (is_repeat_session = 0) / count(*) AS new_session_pct,
    100 * avg(sales) AS conversion_rate_pct
FROM visits WHERE created_at IS NOT NULL GROUP BY ALL
