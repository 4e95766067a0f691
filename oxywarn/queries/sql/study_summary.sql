SELECT study_id, avg(roc_auc) AS roc_auc, {mean_metric_columns},
       count(*) FILTER (status = 'ok') AS n_ok, count(*) AS n_total, 0.8::DOUBLE AS target_recall
FROM {tuned_case_results} GROUP BY study_id
