SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY id)::INTEGER AS row_no,
    id AS record_id, created_at
FROM raw_rows QUALIFY row_no <= 5
