SELECT case_id, n_loaded, n_timed, coalesce(n_series, 0) AS n_series, n_rows AS n_model,
       n_rows * 4 // 5 AS n_train, n_rows - n_train AS n_test
FROM (SELECT case_id, count(*) AS n_loaded, count(t_ms) AS n_timed FROM {finite_samples} GROUP BY 1)
JOIN {class_balance} USING (case_id)
LEFT JOIN (SELECT case_id, count(*) AS n_series FROM {adaptive_resample} GROUP BY 1) USING (case_id)
