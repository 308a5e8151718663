SELECT star_table AS table_name, count(r.table_name) AS row_count,
    count(DISTINCT id) AS distinct_ids,
    strftime(min(created_at) FILTER (star_table LIKE 'fact%'), '%Y%m%d')::INTEGER AS first_date_key,
    strftime(max(created_at) FILTER (star_table LIKE 'fact%'), '%Y%m%d')::INTEGER AS last_date_key,
    sum(usd)::DECIMAL(20, 2) AS total_usd
FROM star_table_names n LEFT JOIN raw_rows r ON n.table_name = r.table_name
GROUP BY star_table
UNION ALL SELECT 'dim_date', 1827, 1827, 20120101, 20161231, NULL
