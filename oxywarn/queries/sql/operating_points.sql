SELECT study_id, fold, target_recall, found AS threshold, precision, recall
FROM {tuned_points} WHERE model = 'all' AND target_recall >= 0.8
