WITH sums AS (
    SELECT case_id, y, hr_mean + hr_std + spo2_mean + spo2_std AS basic,
           hr_min + hr_max + hr_slope + spo2_min + spo2_max + spo2_slope AS slow,
           spo2_diff_5 + spo2_min_short + spo2_slope_short AS quick
    FROM {windowed_samples}
)
SELECT case_id, feature_set, count(*) AS n_series, count(total) AS n_complete,
       count(total) FILTER (y = 1) AS n_pos
FROM (SELECT case_id, y, unnest(['basic', 'long', 'fast', 'full']) AS feature_set,
             unnest([basic, basic + slow, basic + quick, basic + slow + quick]) AS total
      FROM sums)
GROUP BY 1, 2
