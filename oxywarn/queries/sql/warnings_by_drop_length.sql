WITH lows AS (
    SELECT *, count(*) FILTER (spo2 >= 98)
                  OVER (PARTITION BY study_id, fold, case_id ORDER BY idx) AS normal_so_far
    FROM {held_out_timelines} QUALIFY spo2 < 98
), drops AS (
    SELECT study_id, fold, case_id, arg_min(seq, idx) AS seq, max(t_ms) - min(t_ms) AS duration_ms
    FROM lows GROUP BY study_id, fold, case_id, normal_so_far
)
SELECT study_id,
       CASE WHEN duration_ms < 15000 THEN 'short' WHEN duration_ms < 60000 THEN 'medium'
            ELSE 'long' END AS drop_length,
       count(*) AS n_drops, count(lead_ms) AS n_warned, n_warned / n_drops AS warned_share,
       avg(lead_ms) AS mean_lead_ms
FROM {alert_lead_times} JOIN drops USING (study_id, fold, case_id, seq)
GROUP BY 1, 2
