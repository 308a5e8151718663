SELECT star_table AS table_name, count(r.table_name) AS row_count
FROM star_table_names n LEFT JOIN raw_rows r ON n.table_name = r.table_name
GROUP BY star_table
UNION ALL SELECT 'dim_date', count(*) FROM calendar
