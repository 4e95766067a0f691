SELECT study_id, target_recall, count(*) AS n_cases,
       count(*) FILTER (recall < target_recall) AS n_below,
       avg(greatest(target_recall - recall, 0)) AS mean_shortfall, min(recall) AS worst_recall
FROM {tuned_metrics} WHERE model = 'all' AND target_recall <= 0.8 GROUP BY 1, 2
