WITH classes AS (
    SELECT study_id, fold, entry, sum(y)::BIGINT AS support, avg((alert = (y = 1))::INT) AS accuracy,
           {alert_metric_columns}
    FROM (SELECT study_id, fold, unnest(['class_0', 'class_1']) AS entry, unnest([1 - y, y]) AS y,
                 unnest([score < 0.5, score >= 0.5]) AS alert
          FROM fold_scores WHERE split = 'test')
    GROUP BY 1, 2, 3
)
SELECT study_id, fold, entry, precision, recall, f1, support, accuracy FROM classes
UNION ALL
SELECT study_id, fold, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT,
       max(accuracy)
FROM classes GROUP BY 1, 2
UNION ALL
SELECT study_id, fold, 'weighted', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
       sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY 1, 2
