SELECT s.*, target_recall, threshold, score >= threshold AS alert
FROM {model_scores} s JOIN {tuned_points} USING (study_id, fold, model)
WHERE split = 'test'
