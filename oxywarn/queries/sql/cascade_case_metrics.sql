SELECT study_id, fold, case_id, variant, {alert_metric_columns}
FROM (SELECT study_id, fold, case_id, y, unnest(['s1', 's2', 'two']) AS variant,
             unnest([score >= t1, score2 >= t2_alone, score >= t1 AND score2 >= t2]) AS alert
      FROM fold_scores JOIN {stage2_threshold} USING (study_id, fold)
      WHERE split = 'test' AND score2 IS NOT NULL)
GROUP BY 1, 2, 3, 4 HAVING min(y) < max(y)
