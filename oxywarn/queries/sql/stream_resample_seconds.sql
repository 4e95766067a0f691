SELECT case_id, floor(s.t_ms / 1000)::BIGINT * 1000 AS t_bin, min(s.t_ms) AS t_ms,
       count(*) AS n_rows, avg(hr) AS hr, avg(spo2) AS spo2
FROM {stream_feed_ingest} s WHERE route = 'ok'
GROUP BY 1, 2
