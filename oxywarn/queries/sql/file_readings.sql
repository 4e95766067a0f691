SELECT case_id, seq, numbers[1] AS t_ms, numbers[2] AS hr, numbers[3] AS spo2
FROM (SELECT *, list_transform([time_text, hr_text, spo2_text], lambda field:
          CASE WHEN regexp_full_match(
                        field, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
                    AND isfinite(try_cast(field AS DOUBLE))
               THEN try_cast(field AS DOUBLE) END) AS numbers
      FROM {trend_csv_scan})
