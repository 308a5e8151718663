WITH periods AS (
    SELECT if(grouping(month) = 1, 'total', 'month') AS scope,
        min(full_date) AS period_start, max(full_date) AS period_end
    FROM (SELECT *, date_trunc('month', full_date) AS month FROM calendar)
    WHERE full_date BETWEEN DATE '2014-01-15' AND DATE '2014-12-20'
    GROUP BY ROLLUP (month)
),
windows AS (
    SELECT *, (period_start - to_months(back))::DATE AS first_day,
        if(period_end = last_day(period_end), last_day(period_end - to_months(back)),
            (period_end - to_months(back))::DATE) AS final_day
    FROM (SELECT *, unnest([0, 1, 12]) AS back FROM periods)
),
cards AS (
    SELECT scope, period_start, period_end, back, count(website_session_id) AS found,
        unnest(['total_sessions', 'new_sessions', 'repeat_sessions', 'mobile_sessions',
            'paid_search_pct', 'total_users', 'conversion_rate_pct', 'bounce_rate_pct',
            'desktop_cvr_pct', 'mobile_cvr_pct']) AS measure,
        unnest([count(website_session_id), count(*) FILTER (is_repeat_session = 0),
            count(*) FILTER (is_repeat_session = 1), count(*) FILTER (device_type = 'mobile'),
            100 * avg(paid_search::INTEGER), count(DISTINCT user_id), 100 * avg(sales),
            100 * avg((views = 1)::INTEGER), 100 * avg(sales) FILTER (device_type = 'desktop'),
            100 * avg(sales) FILTER (device_type = 'mobile')]) AS value
    FROM windows
    LEFT JOIN (FROM visits WHERE traffic_source_type IN ('paid_gsearch', 'organic_search'))
        ON session_date BETWEEN first_day AND final_day
    GROUP BY scope, period_start, period_end, back
)
SELECT *, 100 * (measure_value - previous_month) / nullif(previous_month, 0) AS mom_pct,
    100 * (measure_value - prior_year) / nullif(prior_year, 0) AS py_pct
FROM (
    SELECT scope, period_start, period_end, measure,
        max(value) FILTER (back = 0) AS measure_value,
        max(value) FILTER (back = 1 AND found > 0) AS previous_month,
        max(value) FILTER (back = 12 AND found > 0) AS prior_year
    FROM cards GROUP BY ALL
)
