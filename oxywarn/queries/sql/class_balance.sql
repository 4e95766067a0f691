SELECT case_id, count(y) AS n_rows, count(*) FILTER (y = 1) AS n_pos,
       count(*) FILTER (y = 0) AS n_neg, avg(y) AS event_rate, count(DISTINCT y)::INT AS n_classes
FROM (SELECT DISTINCT case_id FROM {finite_samples}) LEFT JOIN {model_table} USING (case_id)
GROUP BY case_id
