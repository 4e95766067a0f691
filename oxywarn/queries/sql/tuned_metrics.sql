SELECT *
FROM (SELECT study_id, fold, case_id, model, target_recall, threshold, {alert_metric_columns}
      FROM {tuned_alerts} GROUP BY 1, 2, 3, 4, 5, 6)
JOIN {case_areas} USING (study_id, fold, case_id, model)
WHERE roc_auc IS NOT NULL
