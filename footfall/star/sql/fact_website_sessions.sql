SELECT website_session_id, user_id, strftime(created_at, '%Y%m%d')::INTEGER AS session_date_key,
    created_at, session_date, hour(created_at)::INTEGER AS session_hour, is_repeat_session,
    device_type, utm_source, utm_campaign, utm_content, http_referer, traffic_source_type
FROM session_rows
