SELECT table_name, min(created_at) AS earliest_date, max(created_at) AS latest_date,
    date_diff('month', earliest_date, latest_date)::INTEGER AS months_covered
FROM raw_table_names LEFT JOIN raw_rows USING (table_name)
GROUP BY table_name
