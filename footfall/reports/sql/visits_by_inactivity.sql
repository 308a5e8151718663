WITH pauses AS (
    SELECT *, epoch_us(created_at)
        - epoch_us(lag(created_at) OVER (PARTITION BY website_session_id ORDER BY place)) AS pause
    FROM distinct_views WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800e6)
        OVER (PARTITION BY website_session_id ORDER BY place) AS visit_no
    FROM pauses
)
SELECT website_session_id, visit_no, min(created_at) AS started_at, max(created_at) AS ended_at,
    count(*) AS pageviews
FROM numbered GROUP BY ALL
