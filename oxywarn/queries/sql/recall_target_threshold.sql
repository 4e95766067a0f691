SELECT study_id, fold, threshold, precision, recall, found IS NULL AS fallback
FROM {tuned_points} WHERE model = 'all' AND target_recall = 0.8
