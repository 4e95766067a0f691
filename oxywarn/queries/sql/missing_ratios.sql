SELECT *, n_missing / n_rows AS missing_ratio,
       row_number() OVER (PARTITION BY case_id ORDER BY n_missing DESC, column_name)::INT
           AS missing_rank
FROM (SELECT case_id, column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing
      FROM (SELECT case_id, unnest(['t_ms', 'hr', 'spo2']) AS column_name,
                   unnest([t_ms, hr, spo2]) AS x
            FROM {finite_samples})
      GROUP BY ALL)
