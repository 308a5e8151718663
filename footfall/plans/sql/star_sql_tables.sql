WITH winners AS (
    SELECT website_session_id,
        CASE WHEN utm_source IS NULL THEN if(http_referer IS NULL, 'direct', 'organic_search')
            WHEN utm_source IN ('gsearch', 'bsearch') AND utm_campaign IS NOT NULL
                THEN 'paid_' || utm_source
            ELSE if(utm_source = 'socialbook', 'paid_social', 'other') END AS source
    FROM uploaded_sessions WHERE website_session_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY website_session_id)
),
facts(state, id, source) AS (
    SELECT 'built', website_session_id, traffic_source_type FROM session_rows
    UNION ALL SELECT 'updated', * FROM winners
    UNION ALL SELECT 'updated', website_session_id, traffic_source_type
    FROM distinct_sessions ANTI JOIN winners USING (website_session_id)
),
totals AS (
    SELECT state,
        (SELECT count(*) FROM facts f WHERE f.state = s.state) AS all_rows,
        (SELECT count(DISTINCT id) FROM facts f WHERE f.state = s.state) AS sessions,
        (SELECT count(DISTINCT order_id) FROM shop_orders JOIN facts f ON id = website_session_id
            WHERE f.state = s.state) AS orders
    FROM (VALUES ('built'), ('updated')) s(state)
),
figures(state, figure, subject, value) AS (
    SELECT state, 'row_count', star_table, if(table_name = 'website_sessions', all_rows,
        (SELECT count(*) FROM raw_rows r WHERE r.table_name = t.table_name))
    FROM totals, star_table_names t
    UNION ALL SELECT state, 'row_count', 'dim_date', (SELECT count(*) FROM calendar) FROM totals
    UNION ALL SELECT state, 'source_rows', source, count(*) FROM facts GROUP BY ALL
    UNION ALL SELECT state, 'source_pct', source,
        (20000 * count(*) + all_rows) // (2 * all_rows) * 0.01
    FROM facts JOIN totals USING (state) GROUP BY state, source, all_rows
    UNION ALL SELECT state, 'total_sessions', 'all', sessions FROM totals
    UNION ALL SELECT state, 'total_orders', 'all', orders FROM totals
    UNION ALL SELECT state, 'conversion_rate_pct', 'all',
        (20000 * orders + sessions) // nullif(2 * sessions, 0) * 0.01 FROM totals
    UNION ALL SELECT state, 'first_pageviews', 'all',
        (SELECT count(*) FROM distinct_views WHERE place = 1) FROM totals
)
SELECT state, figure, subject, value::DECIMAL(20, 2) AS figure_value FROM figures
