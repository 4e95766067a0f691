SELECT study_id, fold, case_id, threshold AS tuned_threshold,
       b.precision AS base_precision, b.recall AS base_recall, b.f1 AS base_f1,
       b.fp AS base_fp, b.fn AS base_fn,
       t.precision AS tuned_precision, t.recall AS tuned_recall, t.f1 AS tuned_f1,
       t.fp AS tuned_fp, t.fn AS tuned_fn,
       v.precision AS tunedf_precision, v.recall AS tunedf_recall, v.f1 AS tunedf_f1,
       v.fp AS tunedf_fp, v.fn AS tunedf_fn
FROM {decision_rule_metrics} b
JOIN {decision_rule_metrics} t USING (study_id, fold, case_id)
JOIN {decision_rule_metrics} v USING (study_id, fold, case_id)
JOIN {tuned_points} USING (study_id, fold)
WHERE b.variant = 'base' AND t.variant = 'tuned' AND v.variant = 'vote_5_7'
  AND model = 'all' AND target_recall = 0.9
