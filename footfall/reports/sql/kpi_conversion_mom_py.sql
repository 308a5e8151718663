WITH cards AS (
    SELECT month_start,
        unnest(['conversion_rate_pct', 'bounce_rate_pct', 'desktop_cvr_pct', 'mobile_cvr_pct'])
            AS measure,
        100 * unnest([avg(sales), avg((views = 1)::INTEGER),
            avg(sales) FILTER (device_type = 'desktop'),
            avg(sales) FILTER (device_type = 'mobile')]) AS measure_value
    FROM visits WHERE created_at IS NOT NULL GROUP BY month_start
)
SELECT c.*, m.measure_value AS previous_month, y.measure_value AS prior_year,
    100 * (c.measure_value - previous_month) / nullif(previous_month, 0) AS mom_pct,
    100 * (c.measure_value - prior_year) / nullif(prior_year, 0) AS py_pct
FROM cards c
LEFT JOIN cards m ON m.measure = c.measure AND m.month_start = c.month_start - INTERVAL 1 MONTH
LEFT JOIN cards y ON y.measure = c.measure AND y.month_start = c.month_start - INTERVAL 1 YEAR
