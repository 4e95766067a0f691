SELECT *, tp / (tp + fp) AS precision, coalesce(tp / nullif(n_pos, 0), 0) AS recall,
       2 * tp / (tp + fp + n_pos) AS f1
FROM (SELECT DISTINCT study_id, fold, split, model, score AS threshold,
             (sum(y) OVER from_top)::BIGINT AS tp, (sum(1 - y) OVER from_top)::BIGINT AS fp,
             (sum(y) OVER (PARTITION BY study_id, fold, split, model))::BIGINT AS n_pos
      FROM {model_scores}
      WINDOW from_top AS (PARTITION BY study_id, fold, split, model ORDER BY score DESC))
