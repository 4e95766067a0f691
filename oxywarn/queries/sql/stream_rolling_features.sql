-- with adaptive_resample as monitored_samples
SELECT * EXCLUDE (hr, spo2, y, spo2_min_partial, future_min, horizon_passed)
FROM {windowed_samples}
