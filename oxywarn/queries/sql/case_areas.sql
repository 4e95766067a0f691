SELECT study_id, fold, case_id, model, sum(y)::BIGINT AS n_pos, sum(1 - y)::BIGINT AS n_neg,
       (sum(y * mid_rank) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS roc_auc
FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
      FROM {model_scores} WHERE split = 'test'
      WINDOW by_score AS (PARTITION BY study_id, fold, case_id, model ORDER BY score))
GROUP BY 1, 2, 3, 4
