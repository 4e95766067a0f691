SELECT study_id, fold, threshold, precision, recall, f1
FROM {model_curves} WHERE model = 'all' AND split = 'train'
QUALIFY row_number() OVER (PARTITION BY study_id, fold ORDER BY f1 DESC, threshold) = 1
