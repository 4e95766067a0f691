WITH listed AS (
    SELECT case_id, coalesce(n_classes, 0) AS n_classes, coalesce(n_series, 0) > 0 AS built,
           n_pos, n_neg
    FROM case_list LEFT JOIN {class_balance} USING (case_id)
    LEFT JOIN {stage_row_counts} USING (case_id)
    WHERE origin = 'store'
)
SELECT case_id, n_classes,
       CASE WHEN NOT built THEN 'build_failed' WHEN n_classes < 2 THEN 'one_class_test'
            WHEN count(*) FILTER (n_classes = 2) OVER other_cases = 0 THEN 'no_train'
            ELSE 'ok' END AS status,
       CASE WHEN NOT built THEN 'build_failed' WHEN n_classes < 2 THEN 'one_class_test'
            WHEN count(*) FILTER (built) OVER other_cases = 0 THEN 'no_train'
            WHEN sum(n_pos) OVER other_cases = 0 OR sum(n_neg) OVER other_cases = 0
                THEN 'one_class_train'
            ELSE 'ok' END AS status_keep_all
FROM listed
WINDOW other_cases AS (ORDER BY case_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
