-- 'all' is the first model on every row; 'first' and 'second' cover the rows that have both scores.
SELECT study_id, fold, split, case_id, seq, t_ms, spo2, y, 'all' AS model, score FROM fold_scores
UNION ALL
SELECT study_id, fold, split, case_id, seq, t_ms, spo2, y, unnest(['first', 'second']),
       unnest([score, score2])
FROM fold_scores WHERE score2 IS NOT NULL
