WITH merged AS (
    SELECT case_id, seq, t_ms, hr, spo2, true AS resampled
    FROM {resample_seconds} JOIN {case_cadence} USING (case_id) WHERE dt_ms < 500
    UNION ALL
    SELECT case_id, seq, t_ms, hr, spo2, false
    FROM {timed_samples} JOIN {case_cadence} USING (case_id) WHERE dt_ms >= 500
), steps AS (
    SELECT case_id, t_ms - lag(t_ms) OVER (PARTITION BY case_id ORDER BY t_ms, seq) AS step
    FROM merged
)
SELECT case_id, seq, t_ms, hr, spo2, dt_ms, resampled
FROM merged
JOIN (SELECT case_id, median(step) AS dt_ms FROM steps WHERE step > 0 GROUP BY 1) USING (case_id)
