-- with finite_samples as file_readings
SELECT * FROM {model_table}
