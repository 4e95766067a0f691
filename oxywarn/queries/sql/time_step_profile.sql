SELECT case_id, count(step) AS n_steps, count(*) FILTER (step = 0) AS n_zero, dt_ms,
       count(*) FILTER (step > 2 * dt_ms) AS n_gaps,
       coalesce(sum(step) FILTER (step > 2 * dt_ms), 0) AS gap_ms,
       max(step) AS max_step_ms, count(*) FILTER (t_ms < newest) AS n_late
FROM (SELECT *, max(t_ms) OVER (PARTITION BY case_id ORDER BY seq) AS newest FROM {sample_steps})
JOIN {case_cadence} USING (case_id)
GROUP BY case_id, dt_ms
