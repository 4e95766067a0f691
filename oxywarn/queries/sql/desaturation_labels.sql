SELECT case_id, seq, t_ms, spo2, future_min, y FROM {windowed_samples}
