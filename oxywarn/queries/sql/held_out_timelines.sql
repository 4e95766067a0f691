SELECT *, row_number() OVER timeline - 1 AS idx, lag(spo2) OVER timeline AS previous_spo2,
       sum((NOT alert)::INT) OVER timeline AS quiet_so_far
FROM {tuned_alerts} WHERE model = 'all' AND target_recall = 0.8
WINDOW timeline AS (PARTITION BY study_id, fold, case_id ORDER BY t_ms, seq)
