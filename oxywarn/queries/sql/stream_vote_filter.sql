SELECT study_id, fold, case_id, seq, t_ms,
       CASE WHEN state THEN 'raised' ELSE 'cleared' END AS transition
FROM (SELECT *, count(*) OVER recent = 7 AND sum((score >= 0.5)::INT) OVER recent >= 5 AS state
      FROM fold_scores WHERE split = 'test'
      WINDOW recent AS (PARTITION BY study_id, fold, case_id ORDER BY t_ms, seq ROWS 6 PRECEDING))
QUALIFY state <> lag(state, 1, false) OVER (PARTITION BY study_id, fold, case_id ORDER BY t_ms, seq)
