WITH busy AS (
    SELECT session_date AS day FROM distinct_sessions
    WHERE session_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1
),
open_days AS (
    SELECT DISTINCT busy.day + unnest(range(later.day - busy.day + 1))::INTEGER AS full_date
    FROM busy JOIN busy later ON later.day BETWEEN busy.day AND busy.day + 28
),
trading_days AS (
    SELECT full_date, count(website_session_id) AS sessions
    FROM open_days LEFT JOIN distinct_sessions ON session_date = full_date GROUP BY ALL
),
compared AS (
    SELECT d.full_date, d.sessions, median(other.sessions) AS usual_sessions
    FROM trading_days d
    JOIN trading_days other ON abs(other.full_date - d.full_date) IN (0, 7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *, if(sessions > usual_sessions, 'peak', if(sessions > 0, 'dip', 'outage')) AS anomaly
FROM compared
WHERE abs(sessions - usual_sessions) > greatest(usual_sessions / 2, 3 * sqrt(usual_sessions + 1))
