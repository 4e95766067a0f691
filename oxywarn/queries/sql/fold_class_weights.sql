SELECT *, n_train / nullif(2 * (n_train - n_pos), 0) AS weight_0,
       n_train / nullif(2 * n_pos, 0) AS weight_1
FROM (SELECT case_id AS test_case, pool,
             coalesce(sum(member) OVER other_cases, 0)::BIGINT AS n_cases,
             coalesce(sum(member * n_rows) OVER other_cases, 0)::BIGINT AS n_train,
             coalesce(sum(member * c.n_pos) OVER other_cases, 0)::BIGINT AS n_pos
      FROM (SELECT *, unnest(['all', 'two_class']) AS pool,
                   unnest([1, (n_classes = 2)::INT]) AS member
            FROM {class_balance} WHERE n_rows > 0) c
      WINDOW other_cases AS (
          PARTITION BY pool ORDER BY case_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
