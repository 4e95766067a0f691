SELECT study_id, fold, split, {alert_metric_columns}
FROM (SELECT *, score >= 0.5 AS alert FROM fold_scores)
GROUP BY 1, 2, 3
