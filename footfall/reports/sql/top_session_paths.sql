WITH turns AS (
    FROM distinct_views WHERE website_session_id IS NOT NULL
    QUALIFY page_type IS DISTINCT FROM
        lag(page_type) OVER (PARTITION BY website_session_id ORDER BY place)
),
routes AS (
    SELECT string_agg(page_type, '>' ORDER BY place) AS path, count(*) AS path_length,
        website_session_id IN (SELECT website_session_id FROM shop_orders) AS converted
    FROM turns GROUP BY website_session_id
)
SELECT row_number() OVER (ORDER BY count(*) DESC, path_length, path)::INTEGER AS path_rank,
    path, path_length, count(*) AS sessions, count(*) FILTER (converted) AS converted_sessions
FROM routes GROUP BY path, path_length QUALIFY path_rank <= 50
