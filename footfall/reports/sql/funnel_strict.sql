WITH routes AS (
    SELECT website_session_id, string_agg(page_type, ' ' ORDER BY place) AS route
    FROM distinct_views GROUP BY ALL
),
in_order AS (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS stage_order,
        unnest([true, route LIKE '%product%', route LIKE '%product%cart%',
            route LIKE '%product%cart%shipping%', route LIKE '%product%cart%shipping%billing%',
            route LIKE '%product%cart%shipping%billing%' AND sales > 0]) AS reached
    FROM visits LEFT JOIN routes USING (website_session_id)
)
SELECT *, 100 * sessions / nullif(lag(sessions) OVER (ORDER BY stage_order), 0) AS step_rate_pct
FROM (
    SELECT stage_order, stage, count(*) FILTER (reached) AS sessions
    FROM funnel_stages LEFT JOIN in_order USING (stage_order) GROUP BY ALL
)
