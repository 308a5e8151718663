WITH keys AS (SELECT table_name, id, count(*) AS copies FROM raw_rows GROUP BY ALL)
SELECT *, if(check_name = 'row_count', NULL, observed = 0) AS passed FROM (
    SELECT table_name, 'row_count' AS check_name, '*' AS column_name,
        coalesce(sum(copies), 0)::BIGINT AS observed
    FROM raw_table_names LEFT JOIN keys USING (table_name) GROUP BY table_name
    UNION ALL
    SELECT table_name, 'duplicate_keys', key_name, count(*) FILTER (copies > 1)
    FROM raw_table_names LEFT JOIN keys USING (table_name) GROUP BY table_name, key_name
    UNION ALL
    SELECT table_name, 'null_keys', column_name, null_rows
    FROM raw_nulls WHERE ends_with(column_name, '_id')
)
