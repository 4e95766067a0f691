SELECT * FROM {file_readings} WHERE t_ms IS NOT NULL
