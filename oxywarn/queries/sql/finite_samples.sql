SELECT case_id, seq,
       CASE WHEN isfinite(t_ms) THEN t_ms END AS t_ms,
       CASE WHEN isfinite(hr) THEN hr END AS hr,
       CASE WHEN isfinite(spo2) THEN spo2 END AS spo2
FROM vital_samples
