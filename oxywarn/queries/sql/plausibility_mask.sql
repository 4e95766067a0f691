SELECT case_id, seq, t_ms,
       CASE WHEN s.hr BETWEEN 20 AND 220 THEN s.hr END AS hr,
       CASE WHEN s.spo2 BETWEEN 50 AND 100 THEN s.spo2 END AS spo2,
       coalesce(s.hr NOT BETWEEN 20 AND 220, false) AS hr_masked,
       coalesce(s.spo2 NOT BETWEEN 50 AND 100, false) AS spo2_masked
FROM {timed_samples} s
