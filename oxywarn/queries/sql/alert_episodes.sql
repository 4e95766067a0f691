SELECT study_id, fold, case_id,
       row_number() OVER (PARTITION BY study_id, fold, case_id ORDER BY quiet_so_far) AS episode,
       min(t_ms) AS start_ms, max(t_ms) AS end_ms, count(*) AS n_rows, max(score) AS peak_score,
       max(y) = 0 AS false_alarm
FROM {held_out_timelines} WHERE alert
GROUP BY study_id, fold, case_id, quiet_so_far
