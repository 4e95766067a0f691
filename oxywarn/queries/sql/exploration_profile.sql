SELECT case_id, signal, count(*) AS n_loaded, avg((x IS NULL)::INT) AS missing_ratio,
       count(t_ms) AS n_timed, count(t_ms) FILTER (NOT plausible) AS n_implausible,
       count(t_ms) FILTER (plausible) AS n_valid,
       min(x) FILTER (plausible AND t_ms IS NOT NULL) AS min_value,
       max(x) FILTER (plausible AND t_ms IS NOT NULL) AS max_value
FROM (SELECT case_id, t_ms, unnest(['hr', 'spo2']) AS signal, unnest([hr, spo2]) AS x,
             unnest([hr BETWEEN 20 AND 220, spo2 BETWEEN 50 AND 100]) AS plausible
      FROM {file_readings})
GROUP BY 1, 2
