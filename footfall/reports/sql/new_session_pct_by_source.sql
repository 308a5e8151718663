SELECT traffic_source_type, count(*) AS sessions,
    count(*) FILTER (is_repeat_session = 0) AS new_sessions,
    100 * new_sessions / sessions AS new_session_pct
FROM distinct_sessions GROUP BY traffic_source_type
