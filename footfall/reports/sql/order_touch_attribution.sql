WITH touches AS (
    SELECT t.traffic_source_type, count(*) OVER (PARTITION BY order_id) AS all_touches,
        row_number() OVER (
            PARTITION BY order_id ORDER BY t.created_at, t.website_session_id) AS place
    FROM distinct_orders o
    JOIN distinct_sessions s USING (website_session_id)
    JOIN distinct_sessions t ON t.user_id = s.user_id
        AND t.created_at BETWEEN s.created_at - INTERVAL 720 HOURS AND s.created_at
        AND (t.created_at < s.created_at OR t.website_session_id <= s.website_session_id)
)
SELECT traffic_source_type, count(*) FILTER (place = 1) AS first_touch_orders,
    count(*) FILTER (place = all_touches) AS last_touch_orders,
    sum(1 / all_touches) AS linear_orders
FROM touches GROUP BY ALL
