coalesce(avg(y) FILTER (alert), 0) AS precision,
coalesce(avg(alert::INT) FILTER (y = 1), 0) AS recall,
coalesce(2 * count(*) FILTER (alert AND y = 1) / nullif(sum(alert::INT + y), 0), 0) AS f1,
count(*) FILTER (NOT alert AND y = 0) AS tn,
count(*) FILTER (alert AND y = 0) AS fp,
count(*) FILTER (NOT alert AND y = 1) AS fn,
count(*) FILTER (alert AND y = 1) AS tp
