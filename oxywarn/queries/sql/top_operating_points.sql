SELECT study_id, fold,
       row_number() OVER (PARTITION BY study_id, fold ORDER BY precision DESC, f1 DESC, step)::INT
           AS point_rank,
       step, threshold, precision, recall, f1
FROM {threshold_sweep} WHERE split = 'train' AND recall >= 0.7
QUALIFY point_rank <= 10
