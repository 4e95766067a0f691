SELECT o.study_id, o.fold, o.case_id, o.seq, o.t_ms AS onset_ms, count(w.seq) AS n_warnings,
       o.t_ms - min(w.t_ms) AS lead_ms
FROM (SELECT * FROM {held_out_timelines} WHERE spo2 < 98 AND previous_spo2 >= 98) o
LEFT JOIN (SELECT * FROM {held_out_timelines} WHERE alert AND spo2 >= 98) w
    ON w.study_id = o.study_id AND w.fold = o.fold AND w.case_id = o.case_id
   AND w.t_ms >= o.t_ms - 300000 AND w.t_ms < o.t_ms
GROUP BY 1, 2, 3, 4, 5
