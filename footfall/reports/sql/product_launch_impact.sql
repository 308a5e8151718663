WITH launches AS (
    SELECT product_id, product_name, created_at::DATE AS launch_date
    FROM distinct_products WHERE created_at IS NOT NULL
)
SELECT launches.*,
    count(DISTINCT session_date) FILTER (session_date < launch_date) AS days_before,
    count(*) FILTER (session_date < launch_date) AS sessions_before,
    100 * avg(sales) FILTER (session_date < launch_date) AS cvr_before_pct,
    avg(revenue) FILTER (session_date < launch_date) AS revenue_per_session_before,
    count(DISTINCT session_date) FILTER (session_date >= launch_date) AS days_after,
    count(*) FILTER (session_date >= launch_date) AS sessions_after,
    100 * avg(sales) FILTER (session_date >= launch_date) AS cvr_after_pct,
    avg(revenue) FILTER (session_date >= launch_date) AS revenue_per_session_after
FROM launches LEFT JOIN visits ON session_date BETWEEN launch_date - 28 AND launch_date + 27
GROUP BY product_id, product_name, launch_date
