SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY round(roc_auc, 9) DESC, model)::INT
              AS model_rank
FROM (SELECT study_id, model, count(*) AS n_cases, avg(roc_auc) AS roc_auc, {mean_metric_columns}
      FROM {tuned_metrics} WHERE model <> 'all' AND target_recall = 0.9 GROUP BY 1, 2)
