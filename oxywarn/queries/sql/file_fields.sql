SELECT path, line_no, line_text,
       list_transform(
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
           lambda field: CASE WHEN field LIKE '"%'
               THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
               ELSE field END) AS fields,
       is_header
FROM (SELECT path, line_no, line_no = min(line_no) OVER (PARTITION BY path) AS is_header,
             CASE WHEN is_header AND starts_with(t.line_text, chr(65279)) THEN t.line_text[2:]
                  ELSE t.line_text END AS line_text
      FROM trend_lines t)
