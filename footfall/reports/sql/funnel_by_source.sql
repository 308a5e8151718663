SELECT *, 100 - 100 * sessions / nullif(lag(sessions) OVER stages, 0) AS drop_off_pct,
    100 * sessions / first(sessions) OVER stages AS completion_pct
FROM (
    SELECT traffic_source_type, stage_order, stage, count(*) FILTER (reached) AS sessions
    FROM funnel_stages JOIN stages_reached USING (stage_order) GROUP BY ALL
)
WINDOW stages AS (PARTITION BY traffic_source_type ORDER BY stage_order)
