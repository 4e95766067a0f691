SELECT case_id, line_no AS seq,
       nullif(fields[list_position(header, 'RelativeTimeMilliseconds')], '') AS time_text,
       nullif(fields[list_position(header, 'HR')], '') AS hr_text,
       nullif(fields[list_position(header, 'SpO2')], '') AS spo2_text
FROM {file_records} WHERE usable
