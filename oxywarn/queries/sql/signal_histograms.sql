WITH readings AS (
    SELECT case_id, 'hr' AS signal, hr AS x FROM {plausibility_mask} WHERE hr IS NOT NULL
    UNION ALL
    SELECT case_id, 'spo2', spo2 FROM {plausibility_mask} WHERE spo2 IS NOT NULL
), spans AS (
    SELECT case_id, signal,
           min(x) - CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS lo,
           max(x) + CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS hi
    FROM readings GROUP BY 1, 2
), counts AS (
    SELECT case_id, signal, least(29, floor((x - lo) * 30 / (hi - lo)))::INT AS bin, count(*) AS n
    FROM readings JOIN spans USING (case_id, signal) GROUP BY ALL
)
SELECT case_id, signal, bin, lo + bin * (hi - lo) / 30 AS bin_lo,
       lo + (bin + 1) * (hi - lo) / 30 AS bin_hi, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(30))::INT AS bin FROM spans)
LEFT JOIN counts USING (case_id, signal, bin)
