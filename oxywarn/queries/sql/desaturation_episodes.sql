SELECT case_id, row_number() OVER (PARTITION BY case_id ORDER BY breaks) AS episode,
       min(t_ms) AS start_ms, max(t_ms) AS end_ms, count(*) AS n_rows, min(spo2) AS min_spo2
FROM (SELECT *, sum(CASE WHEN spo2 < 98 THEN 0 ELSE 1 END)
                    OVER (PARTITION BY case_id ORDER BY t_ms, seq) AS breaks
      FROM {timed_samples})
WHERE spo2 < 98
GROUP BY case_id, breaks
