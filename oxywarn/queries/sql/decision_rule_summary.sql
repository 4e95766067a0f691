SELECT study_id, variant, count(*) AS n_cases, {mean_metric_columns}
FROM {decision_rule_metrics} GROUP BY 1, 2
