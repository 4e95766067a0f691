SELECT * EXCLUDE (spo2_min_partial, future_min, horizon_passed)
FROM {windowed_samples}
WHERE hr_mean + hr_std + hr_min + hr_max + hr_slope + spo2_mean + spo2_std + spo2_min + spo2_max
      + spo2_slope + spo2_diff_5 + spo2_min_short + spo2_slope_short IS NOT NULL
