SELECT website_session_id, user_id, created_at, is_repeat_session,
    (row_number() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) > 1)::INTEGER
        AS expected_flag
FROM distinct_sessions WHERE user_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY is_repeat_session IS DISTINCT FROM expected_flag
