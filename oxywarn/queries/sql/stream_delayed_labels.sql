-- with adaptive_resample as monitored_samples
SELECT case_id, seq, t_ms, y FROM {windowed_samples} WHERE y = 1 OR horizon_passed
