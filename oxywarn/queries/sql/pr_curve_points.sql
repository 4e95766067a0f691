SELECT study_id, fold, split, threshold, tp, fp, precision, recall
FROM {model_curves} WHERE model = 'all'
