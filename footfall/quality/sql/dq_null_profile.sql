SELECT table_name, column_name, coalesce(n, 0) AS row_count, null_rows,
    floor(10000 * null_rows / n + 0.5) / 100 AS null_pct
FROM raw_nulls
LEFT JOIN (SELECT table_name, count(*) AS n FROM raw_rows GROUP BY ALL) USING (table_name)
