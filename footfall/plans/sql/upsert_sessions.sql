WITH winners AS (
    SELECT * EXCLUDE line_id FROM uploaded_sessions WHERE website_session_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY website_session_id)
),
changes AS (FROM winners EXCEPT FROM website_sessions)
SELECT *,
    if(website_session_id IN (SELECT website_session_id FROM website_sessions),
        'updated', 'inserted')
        AS merge_result
FROM changes
UNION ALL
SELECT DISTINCT *, 'unchanged' FROM website_sessions ANTI JOIN changes USING (website_session_id)
