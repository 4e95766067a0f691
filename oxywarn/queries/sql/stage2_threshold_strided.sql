WITH checked AS (
    SELECT * FROM {second_stage_candidates} WHERE place % greatest(1, n_candidates // 50) = 0
)
SELECT study_id, fold, t1, coalesce(candidate, 0.5) AS t2, coalesce(n, 0)::INT AS n_checked,
       precision, recall
FROM {single_stage_thresholds}
LEFT JOIN (SELECT study_id, fold, count(*) AS n FROM checked GROUP BY 1, 2) USING (study_id, fold)
LEFT JOIN (SELECT * FROM checked WHERE recall >= 0.75) USING (study_id, fold)
QUALIFY row_number() OVER (PARTITION BY study_id, fold ORDER BY precision DESC, candidate) = 1
