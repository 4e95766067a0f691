SELECT case_id, floor(s.t_ms / 1000) * 1000 AS t_bin, min(seq) AS seq, count(*) AS n_rows,
       min(s.t_ms) AS t_ms, avg(s.t_ms) AS t_mean_ms, avg(hr) AS hr, avg(spo2) AS spo2
FROM {timed_samples} s
GROUP BY 1, 2
