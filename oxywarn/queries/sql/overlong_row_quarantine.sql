SELECT case_id, line_no, len(header)::INT AS n_expected, len(fields)::INT AS n_fields, line_text
FROM {file_records} WHERE usable AND len(fields) > len(header)
