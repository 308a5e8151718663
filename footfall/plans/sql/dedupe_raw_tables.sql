SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS rows_before, count(copies) AS rows_after,
    rows_before - rows_after AS rows_removed, coalesce(max(copies), 0) AS max_copies
FROM raw_table_names
LEFT JOIN (SELECT table_name, id, count(*) AS copies FROM raw_rows GROUP BY ALL) USING (table_name)
GROUP BY table_name
