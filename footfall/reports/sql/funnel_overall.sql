SELECT *, 100 * sessions / nullif(lag(sessions) OVER stages, 0) AS step_rate_pct,
    100 * sessions / nullif(first(sessions) OVER stages, 0) AS cumulative_rate_pct
FROM (
    SELECT stage_order, stage, count(*) FILTER (reached) AS sessions
    FROM funnel_stages LEFT JOIN stages_reached USING (stage_order) GROUP BY ALL
)
WINDOW stages AS (ORDER BY stage_order)
