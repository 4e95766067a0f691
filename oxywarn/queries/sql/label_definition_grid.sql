WITH lows AS (
    SELECT case_id, horizon_sec,
           min(spo2) OVER (PARTITION BY case_id, horizon_sec ORDER BY t_ms, seq
                           ROWS BETWEEN CURRENT ROW
                           AND greatest(1, floor(horizon_sec * 1000 / dt_ms))::BIGINT - 1 FOLLOWING)
               AS lowest
    FROM (SELECT *, unnest([60, 300, 600]) AS horizon_sec FROM {adaptive_resample})
), cases AS (
    SELECT spo2_limit, horizon_sec, count(*) AS n, count(*) FILTER (lowest < spo2_limit) AS pos
    FROM (SELECT *, unnest([90, 94, 98]) AS spo2_limit FROM lows)
    GROUP BY spo2_limit, horizon_sec, case_id
)
SELECT spo2_limit, horizon_sec, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(pos), 0)::BIGINT AS n_pos, sum(pos) / sum(n) AS event_rate,
       count(*) FILTER (pos > 0 AND pos < n) AS n_two_class
FROM (SELECT *, unnest([60, 300, 600]) AS horizon_sec
      FROM (SELECT unnest([90, 94, 98]) AS spo2_limit))
LEFT JOIN cases USING (spo2_limit, horizon_sec)
GROUP BY 1, 2
