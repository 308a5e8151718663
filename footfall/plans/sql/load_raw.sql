SELECT upload_id, file_name, count(p.line_id) AS data_lines, count(reason) AS bad_lines,
    if(bad_lines = 0, 'loaded', 'aborted') AS status,
    if(bad_lines = 0, data_lines, 0) AS rows_loaded,
    if(bad_lines = 0, coalesce(sum(len(v) - list_count(v)), 0), 0)::BIGINT AS null_values
FROM (SELECT DISTINCT upload_id, file_name FROM landing_lines JOIN export_columns USING (file_name))
LEFT JOIN parsed_lines p USING (upload_id, file_name)
GROUP BY upload_id, file_name
