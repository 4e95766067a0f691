SELECT case_id, line_no, line_text, fields, header, missing_columns = '' AS usable
FROM {file_fields} JOIN {file_headers} USING (path)
WHERE case_id IS NOT NULL AND NOT is_header AND regexp_matches(line_text, '[^ \t]')
