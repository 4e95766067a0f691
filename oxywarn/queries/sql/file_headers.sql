SELECT path, CASE WHEN path = printf('case%02d/case%02d_trenddata.csv', id, id) THEN id END AS case_id,
       fields AS header,
       coalesce(array_to_string(list_filter(['RelativeTimeMilliseconds', 'HR', 'SpO2'],
                                            lambda needed: NOT list_contains(fields, needed)), ','),
                '') AS missing_columns
FROM (SELECT *, try_cast(regexp_extract(path, '^case([0-9]+)/', 1) AS BIGINT) AS id
      FROM {file_fields} WHERE is_header)
