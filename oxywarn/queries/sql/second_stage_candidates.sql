WITH train AS (
    SELECT *, sum(y) OVER (PARTITION BY study_id, fold) AS n_pos
    FROM fold_scores WHERE split = 'train' AND score2 IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY study_id, fold ORDER BY candidate) - 1 AS place,
       count(*) OVER (PARTITION BY study_id, fold) AS n_candidates
FROM (SELECT DISTINCT study_id, fold, score2 AS candidate,
             sum(y) OVER from_top / count(*) OVER from_top AS precision,
             sum(y) OVER from_top / nullif(n_pos, 0) AS recall
      FROM train JOIN {single_stage_thresholds} USING (study_id, fold) WHERE score >= t1
      WINDOW from_top AS (PARTITION BY study_id, fold ORDER BY score2 DESC))
