SELECT study_id, fold, CASE WHEN spo2 < 98 THEN 'already_low' ELSE 'not_yet_low' END AS phase,
       threshold, {alert_metric_columns}
FROM {held_out_timelines} GROUP BY 1, 2, 3, 4
