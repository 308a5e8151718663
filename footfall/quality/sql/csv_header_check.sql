SELECT * FROM (
    SELECT upload_id, file_name,
        unnest(range(1, greatest(len(names), len(found)) + 1))::INTEGER AS field_no,
        unnest(names) AS expected_name,
        lower(trim(replace(unnest(found), '"', ''), ' ')) AS found_name
    FROM (
        SELECT *, string_split(regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g'), ',') AS found
        FROM landing_lines JOIN export_columns USING (file_name) WHERE line_no = 1
    )
)
WHERE expected_name IS DISTINCT FROM found_name
