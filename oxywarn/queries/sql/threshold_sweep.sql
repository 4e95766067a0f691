SELECT study_id, fold, split, step, threshold, {alert_metric_columns}
FROM (SELECT *, 0.05::DOUBLE + step * 0.05::DOUBLE AS threshold, score >= threshold AS alert
      FROM (SELECT *, unnest(range(19))::INT AS step FROM fold_scores))
GROUP BY 1, 2, 3, 4, 5
