SELECT study_id, fold, case_id, {alert_metric_columns}
FROM (SELECT *, score >= 0.5 AS alert FROM fold_scores WHERE split = 'test')
GROUP BY 1, 2, 3
