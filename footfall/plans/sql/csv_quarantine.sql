SELECT line_id, upload_id, file_name, line_no, line_text, reason, bad_column
FROM parsed_lines WHERE reason IS NOT NULL
