SELECT case_id, seq, t_ms, hr, spo2, period_ms AS dt_ms
FROM {stream_feed_ingest} JOIN case_list USING (case_id)
WHERE route = 'ok' AND period_ms > 0
