SELECT case_id, seq, idx, t_ms, y,
       CASE WHEN idx < n * 4 // 5 THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY t_ms, seq) - 1 AS idx,
             count(*) OVER (PARTITION BY case_id) AS n
      FROM {model_table})
