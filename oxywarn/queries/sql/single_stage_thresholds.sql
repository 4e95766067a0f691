SELECT study_id, fold, max(threshold) FILTER (model = 'first') AS t1,
       max(threshold) FILTER (model = 'second') AS t2_alone
FROM {tuned_points} WHERE model <> 'all' AND target_recall = 0.8
GROUP BY 1, 2
