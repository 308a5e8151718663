WITH stages AS (
    SELECT stage_order, stage, count(*) FILTER (reached) AS sessions
    FROM funnel_stages LEFT JOIN stages_reached USING (stage_order) GROUP BY ALL
)
SELECT a.stage AS from_stage, b.stage AS to_stage, a.sessions - b.sessions AS sessions_lost,
    100 * sessions_lost / nullif(a.sessions, 0) AS drop_off_pct
FROM stages a JOIN stages b ON b.stage_order = a.stage_order + 1
ORDER BY sessions_lost DESC, a.stage_order LIMIT 1
