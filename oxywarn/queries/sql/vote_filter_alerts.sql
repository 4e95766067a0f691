SELECT study_id, fold, case_id, seq, fired AS alert,
       (count(*) OVER last_7 = 7 AND sum(fired) OVER last_7 >= 5)::INT AS vote_5_7,
       (count(*) OVER last_7 = 7 AND sum(fired) OVER last_7 >= 6)::INT AS vote_6_7,
       (count(*) OVER last_10 = 10 AND sum(fired) OVER last_10 >= 7)::INT AS vote_7_10
FROM (SELECT *, alert::INT AS fired FROM {tuned_alerts} WHERE model = 'all' AND target_recall = 0.9)
WINDOW last_7 AS (PARTITION BY study_id, fold, case_id ORDER BY t_ms, seq ROWS 6 PRECEDING),
       last_10 AS (PARTITION BY study_id, fold, case_id ORDER BY t_ms, seq ROWS 9 PRECEDING)
