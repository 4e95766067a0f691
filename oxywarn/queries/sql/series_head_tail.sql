SELECT case_id, 'head' AS side,
       row_number() OVER (PARTITION BY case_id ORDER BY t_ms, seq)::INT AS pos,
       seq, t_ms, hr, spo2
FROM {timed_samples} QUALIFY pos <= 10
UNION ALL
SELECT case_id, 'tail',
       row_number() OVER (PARTITION BY case_id ORDER BY t_ms DESC, seq DESC)::INT AS pos,
       seq, t_ms, hr, spo2
FROM {timed_samples} QUALIFY pos <= 10
