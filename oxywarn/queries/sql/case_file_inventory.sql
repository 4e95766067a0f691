SELECT path, string_split(path, '/')[-1] AS file_name, case_id,
       coalesce(origin = 'file', false) AS requested, n_lines, len(header)::INT AS n_columns,
       missing_columns, case_id IS NOT NULL AND missing_columns = '' AS usable
FROM {file_headers}
JOIN (SELECT path, count(*) AS n_lines FROM trend_lines GROUP BY 1) USING (path)
LEFT JOIN case_list USING (case_id)
