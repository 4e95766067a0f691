SELECT case_id, coalesce(n_timed, 0) AS n_timed, dt_ms, dt_all_ms,
       CASE WHEN dt_ms > 0 THEN greatest(3, floor(60000 / dt_ms))::BIGINT END AS w,
       CASE WHEN dt_ms > 0 THEN greatest(3, w // 3) END AS short_w,
       CASE WHEN dt_ms > 0 THEN greatest(1, floor(300000 / dt_ms))::BIGINT END AS h
FROM (SELECT DISTINCT case_id FROM {finite_samples})
LEFT JOIN (SELECT case_id, count(*) AS n_timed, median(step) FILTER (step > 0) AS dt_ms,
                  median(step) AS dt_all_ms
           FROM {sample_steps} GROUP BY case_id) USING (case_id)
