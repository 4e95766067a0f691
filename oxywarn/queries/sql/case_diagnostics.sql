-- with finite_samples as file_readings
WITH cases AS (
    SELECT case_id, missing_columns, dt_ms, coalesce(n_all, 0) AS n_all,
           coalesce(n_timed, 0) AS n_time, n_hr, n_spo2,
           CASE WHEN missing_columns IS DISTINCT FROM '' THEN 'read_csv'
                WHEN n_time < 10 THEN 'time_clean'
                WHEN dt_ms IS NULL THEN 'dt_ms' ELSE 'ok_read' END AS step
    FROM (SELECT case_id FROM case_list WHERE origin = 'file'
          UNION SELECT case_id FROM {file_headers} WHERE case_id IS NOT NULL)
    LEFT JOIN {file_headers} USING (case_id)
    LEFT JOIN {case_cadence} USING (case_id)
    LEFT JOIN (SELECT case_id, count(*) AS n_all, count(hr) AS n_hr, count(spo2) AS n_spo2
               FROM {file_readings} GROUP BY 1) USING (case_id)
)
SELECT case_id, step,
       CASE step WHEN 'read_csv' THEN coalesce('header lacks ' || missing_columns, 'file not found')
                 WHEN 'time_clean' THEN 'fewer than 10 rows have a time'
                 WHEN 'dt_ms' THEN 'time never advances' END AS error,
       printf('case%02d/case%02d_trenddata.csv', case_id, case_id) AS path,
       CASE WHEN step = 'ok_read' THEN dt_ms END AS dt_ms,
       CASE WHEN step <> 'read_csv' THEN n_all END AS n_total,
       CASE WHEN step <> 'read_csv' THEN n_time END AS n_time_ok,
       CASE WHEN step = 'ok_read' THEN n_hr END AS n_hr_ok,
       CASE WHEN step = 'ok_read' THEN n_spo2 END AS n_sp_ok
FROM cases
