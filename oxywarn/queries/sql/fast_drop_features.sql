SELECT case_id, seq, t_ms, spo2_diff_5, spo2_min_short, spo2_min_partial, spo2_slope_short
FROM {windowed_samples}
