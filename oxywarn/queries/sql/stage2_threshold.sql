SELECT study_id, fold, t1, coalesce(candidate, 0.5) AS t2, t2_alone, precision, recall
FROM {single_stage_thresholds}
LEFT JOIN (SELECT * FROM {second_stage_candidates} WHERE recall >= 0.75) USING (study_id, fold)
QUALIFY row_number() OVER (PARTITION BY study_id, fold ORDER BY precision DESC, candidate) = 1
