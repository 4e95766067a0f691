WITH chosen AS (
    SELECT study_id, fold, 'grid' AS rule, threshold AS found
    FROM {top_operating_points} WHERE point_rank = 1
    UNION ALL
    SELECT study_id, fold, 'lowest', min(threshold)
    FROM {pr_curve_points} WHERE split = 'train' AND recall >= 0.7 GROUP BY 1, 2
    UNION ALL
    SELECT study_id, fold, 'precise', found
    FROM {tuned_points} WHERE model = 'all' AND target_recall = 0.7
    UNION ALL
    SELECT study_id, fold, 'best_f1', threshold FROM {best_f1_threshold}
)
SELECT study_id, fold, rule, threshold, {alert_metric_columns}
FROM (SELECT *, coalesce(found, 0.5) AS threshold, score >= threshold AS alert
      FROM (SELECT *, unnest(['default', 'grid', 'lowest', 'precise', 'best_f1']) AS rule
            FROM fold_scores WHERE split = 'test')
      LEFT JOIN chosen USING (study_id, fold, rule))
GROUP BY 1, 2, 3, 4
