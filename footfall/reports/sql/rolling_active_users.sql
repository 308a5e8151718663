WITH active AS (
    SELECT DISTINCT user_id, session_date AS day FROM session_rows
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT session_date, count(DISTINCT user_id) FILTER (day = session_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > session_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS session_date FROM active)
JOIN active ON day BETWEEN session_date - 27 AND session_date
GROUP BY session_date
