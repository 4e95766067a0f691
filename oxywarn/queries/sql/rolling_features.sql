SELECT case_id, seq, t_ms, hr_mean, hr_std, hr_min, hr_max, hr_slope,
       spo2_mean, spo2_std, spo2_min, spo2_max, spo2_slope
FROM {windowed_samples}
