SELECT * EXCLUDE (total), total / n_cases AS cost,
       row_number() OVER (PARTITION BY study_id ORDER BY total, target_recall)::INT AS cost_rank
FROM (SELECT study_id, target_recall, count(*) AS n_cases, avg(roc_auc) AS roc_auc,
             {mean_metric_columns}, sum(5 * fn + fp) AS total
      FROM {tuned_metrics} WHERE model = 'all' AND target_recall <= 0.8 GROUP BY 1, 2)
