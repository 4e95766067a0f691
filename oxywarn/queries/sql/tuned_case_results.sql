SELECT study_id, fold, case_id,
       CASE WHEN roc_auc IS NULL THEN 'one_class_test' ELSE 'ok' END AS status,
       target_recall, threshold, roc_auc, precision, recall, f1, tn, fp, fn, tp
FROM (SELECT DISTINCT study_id, fold, case_id FROM fold_scores WHERE split = 'test')
LEFT JOIN (SELECT * FROM {tuned_metrics} WHERE model = 'all' AND target_recall = 0.8)
    USING (study_id, fold, case_id)
