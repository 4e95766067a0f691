avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1, avg(fp) AS fp, avg(fn) AS fn
