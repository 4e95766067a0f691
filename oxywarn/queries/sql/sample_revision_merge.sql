SELECT case_id, seq,
       CASE WHEN isfinite(t_ms) THEN t_ms END AS t_ms,
       CASE WHEN isfinite(hr) THEN hr END AS hr,
       CASE WHEN isfinite(spo2) THEN spo2 END AS spo2, revision_id
FROM (SELECT * FROM vital_samples UNION ALL BY NAME SELECT * FROM sample_revisions)
QUALIFY row_number() OVER (PARTITION BY case_id, seq
                           ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
