-- with finite_samples as file_readings
SELECT case_id,
       CASE WHEN missing_columns <> '' THEN 'missing_columns'
            WHEN n_series > 0 THEN 'ok' ELSE 'no_cadence' END AS status,
       coalesce(n_timed, 0) AS n_timed, coalesce(n_model, 0) AS n_model, coalesce(n_pos, 0) AS n_pos
FROM {file_headers}
LEFT JOIN {stage_row_counts} USING (case_id)
LEFT JOIN {class_balance} USING (case_id)
WHERE case_id IS NOT NULL
