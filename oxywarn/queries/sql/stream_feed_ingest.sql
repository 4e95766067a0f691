SELECT DISTINCT case_id, seq, floor(epoch_us(measured_at) / 1000)::BIGINT AS t_ms,
       floor(epoch_us(received_at) / 1000)::BIGINT - t_ms AS delay_ms,
       CASE WHEN isfinite(hr) THEN hr END AS hr, CASE WHEN isfinite(spo2) THEN spo2 END AS spo2,
       CASE WHEN t_ms IS NULL THEN 'untimed' WHEN delay_ms > 120000 THEN 'late' ELSE 'ok' END AS route
FROM monitor_feed
