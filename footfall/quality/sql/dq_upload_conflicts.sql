WITH cells AS (
    SELECT file_name, try_cast(v[1] AS BIGINT) AS id,
        unnest(names[2:]) AS column_name, unnest(v[2:]) AS value
    FROM parsed_lines JOIN export_columns USING (file_name)
    WHERE reason IS NULL AND v[1] IS NOT NULL
),
per_id AS (
    SELECT file_name, column_name, id, count(*) AS lines,
        count(DISTINCT [CASE
            WHEN ends_with(column_name, '_usd') THEN try_cast(value AS DECIMAL(10, 2))::VARCHAR
            WHEN regexp_matches(column_name, '_id$|^is_|^items_')
                THEN try_cast(value AS BIGINT)::VARCHAR
            ELSE value END]) AS versions
    FROM cells GROUP BY ALL
)
SELECT file_name, column_name, count(*) FILTER (lines > 1) AS repeated_ids,
    count(*) FILTER (versions > 1) AS changed_ids
FROM per_id GROUP BY file_name, column_name HAVING changed_ids > 0
