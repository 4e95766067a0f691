SELECT *, t_ms - lag(t_ms) OVER (PARTITION BY case_id ORDER BY t_ms, seq) AS step
FROM {timed_samples}
