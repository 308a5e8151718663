SELECT website_session_id, user_id, created_at,
    strftime(created_at, '%Y%m%d')::INTEGER AS session_date_key,
    hour(created_at)::INTEGER AS session_hour, device_type, traffic_source_type
FROM distinct_sessions
