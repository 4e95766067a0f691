SELECT case_id,
       CASE WHEN missing_columns <> '' THEN 'missing_columns'
            WHEN bool_or(excess > 0) THEN 'bad_line' ELSE 'ok' END AS status,
       count(excess) AS n_rows, count(*) FILTER (excess > 0) AS n_long,
       count(*) FILTER (excess < 0) AS n_short, min(line_no) FILTER (excess > 0) AS first_bad_line
FROM {file_headers}
LEFT JOIN (SELECT case_id, line_no, len(fields) - len(header) AS excess FROM {file_records})
    USING (case_id)
WHERE case_id IS NOT NULL
GROUP BY case_id, missing_columns
