SELECT study_id, fold, case_id, count(*) AS n_rows,
       count(*) FILTER (change > 0) AS added, count(*) FILTER (change < 0) AS removed,
       count(*) FILTER (change * y > 0) AS recovered, count(*) FILTER (change * y < 0) AS lost
FROM (SELECT *, (score2 >= t2_alone)::INT - (score >= t1)::INT AS change
      FROM fold_scores JOIN {single_stage_thresholds} USING (study_id, fold)
      WHERE split = 'test' AND score2 IS NOT NULL)
GROUP BY 1, 2, 3
