SELECT case_id, seq, t_ms, hr, spo2,
       coalesce(min(spo2) OVER horizon < 98, false)::INT AS y,
       CASE WHEN count(hr) OVER recent = w THEN avg(hr) OVER recent END AS hr_mean,
       CASE WHEN count(hr) OVER recent = w THEN stddev_samp(hr) OVER recent END AS hr_std,
       CASE WHEN count(hr) OVER recent = w THEN min(hr) OVER recent END AS hr_min,
       CASE WHEN count(hr) OVER recent = w THEN max(hr) OVER recent END AS hr_max,
       (hr - lag(hr, w) OVER timeline) / nullif(t_ms - lag(t_ms, w) OVER timeline, 0) AS hr_slope,
       CASE WHEN count(spo2) OVER recent = w THEN avg(spo2) OVER recent END AS spo2_mean,
       CASE WHEN count(spo2) OVER recent = w THEN stddev_samp(spo2) OVER recent END AS spo2_std,
       CASE WHEN count(spo2) OVER recent = w THEN min(spo2) OVER recent END AS spo2_min,
       CASE WHEN count(spo2) OVER recent = w THEN max(spo2) OVER recent END AS spo2_max,
       (spo2 - lag(spo2, w) OVER timeline) / nullif(t_ms - lag(t_ms, w) OVER timeline, 0)
           AS spo2_slope,
       spo2 - lag(spo2, 5) OVER timeline AS spo2_diff_5,
       CASE WHEN count(spo2) OVER latest = s THEN min(spo2) OVER latest END AS spo2_min_short,
       (spo2 - lag(spo2, s) OVER timeline) / nullif(t_ms - lag(t_ms, s) OVER timeline, 0)
           AS spo2_slope_short,
       min(spo2) OVER latest AS spo2_min_partial,
       min(spo2) OVER horizon AS future_min,
       count(*) OVER horizon = h AS horizon_passed
FROM (SELECT *, greatest(3, floor(60000 / dt_ms))::BIGINT AS w, greatest(3, w // 3) AS s,
             greatest(1, floor(300000 / dt_ms))::BIGINT AS h
      FROM {adaptive_resample})
WINDOW timeline AS (PARTITION BY case_id ORDER BY t_ms, seq),
       recent AS (PARTITION BY case_id ORDER BY t_ms, seq ROWS w - 1 PRECEDING),
       latest AS (PARTITION BY case_id ORDER BY t_ms, seq ROWS s - 1 PRECEDING),
       horizon AS (PARTITION BY case_id ORDER BY t_ms, seq
                   ROWS BETWEEN CURRENT ROW AND h - 1 FOLLOWING)
