SELECT * FROM {finite_samples} WHERE t_ms IS NOT NULL
