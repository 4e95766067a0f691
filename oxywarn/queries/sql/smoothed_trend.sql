SELECT case_id, seq, t_ms / 60000 AS t_min, hr, spo2,
       avg(hr) OVER recent AS hr_roll, avg(spo2) OVER recent AS spo2_roll
FROM {plausibility_mask}
WINDOW recent AS (PARTITION BY case_id ORDER BY t_ms, seq ROWS 59 PRECEDING)
