WITH areas AS (
    SELECT study_id, fold, split, count(*) AS n,
           (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS area
    FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
          FROM fold_scores WINDOW by_score AS (PARTITION BY study_id, fold, split ORDER BY score))
    GROUP BY 1, 2, 3
)
SELECT study_id, fold, coalesce(max(n) FILTER (split = 'train'), 0) AS n_train,
       coalesce(max(n) FILTER (split = 'test'), 0) AS n_test,
       max(area) FILTER (split = 'train') AS train_auc,
       max(area) FILTER (split = 'test') AS test_auc
FROM areas GROUP BY 1, 2
