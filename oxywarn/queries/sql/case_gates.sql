SELECT case_id, n_timed, c.dt_ms AS dt_raw_ms, a.dt_ms,
       CASE WHEN n_timed < 200 THEN 'too_few_rows'
            WHEN c.dt_ms IS NULL THEN 'no_cadence'
            WHEN a.dt_ms IS NULL THEN 'no_cadence_after_resample'
            ELSE 'ok' END AS verdict
FROM {case_cadence} c
LEFT JOIN (SELECT DISTINCT case_id, dt_ms FROM {adaptive_resample}) a USING (case_id)
