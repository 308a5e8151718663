SELECT file_name, count(*) FILTER (reason IS NULL) AS rows_loaded,
    count(reason) AS rows_quarantined,
    count(DISTINCT try_cast(v[1] AS BIGINT)) FILTER (reason IS NULL) AS distinct_ids,
    max(try_cast(v[2] AS TIMESTAMP)) FILTER (reason IS NULL) AS latest_created_at
FROM parsed_lines GROUP BY ALL
