SELECT count(*) AS total_sessions,
    count(*) FILTER (is_repeat_session = 0) AS new_sessions,
    count(*) FILTER (is_repeat_session = 1) AS repeat_sessions,
    count(*) FILTER (device_type = 'mobile') AS mobile_sessions,
    100 * avg(paid_search::INTEGER) AS paid_search_pct,
    count(DISTINCT user_id) AS total_users
FROM distinct_sessions
