SELECT study_id, fold, case_id, seq, 'event' AS marker, idx, t_ms, spo2
FROM {held_out_timelines} WHERE y = 1
UNION ALL
SELECT study_id, fold, case_id, seq, 'alert', idx, t_ms, spo2 FROM {held_out_timelines} WHERE alert
