SELECT case_id, floor(t_ms / 60000)::BIGINT * 60000 AS minute_ms, count(*) AS n_rows,
       avg((hr IS NULL)::INT) AS missing_hr, avg((spo2 IS NULL)::INT) AS missing_spo2,
       count(*) FILTER (hr NOT BETWEEN 20 AND 220 OR spo2 NOT BETWEEN 50 AND 100) AS n_implausible
FROM {stream_feed_ingest} WHERE route = 'ok'
GROUP BY 1, 2
