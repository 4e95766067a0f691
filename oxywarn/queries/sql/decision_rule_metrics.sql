SELECT study_id, fold, case_id, variant, {alert_metric_columns}
FROM (SELECT study_id, fold, case_id, y,
             unnest(['base', 'tuned', 'vote_5_7', 'vote_6_7', 'vote_7_10']) AS variant,
             unnest([(score >= 0.5)::INT, v.alert, vote_5_7, vote_6_7, vote_7_10]) = 1 AS alert
      FROM {vote_filter_alerts} v JOIN fold_scores USING (study_id, fold, case_id, seq))
GROUP BY 1, 2, 3, 4 HAVING min(y) < max(y)
