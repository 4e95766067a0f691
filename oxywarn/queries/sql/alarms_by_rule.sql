WITH states AS (
    UNPIVOT {vote_filter_alerts} ON alert AS tuned, vote_5_7, vote_6_7, vote_7_10
    INTO NAME variant VALUE state
), changes AS (
    SELECT *, state > lag(state, 1, 0)
                  OVER (PARTITION BY study_id, fold, case_id, variant ORDER BY t_ms, seq) AS starts
    FROM states JOIN fold_scores USING (study_id, fold, case_id, seq)
)
SELECT study_id, variant, count(DISTINCT (fold, case_id)) AS n_cases,
       count(*) FILTER (starts) AS n_alarms, count(*) FILTER (starts AND y = 0) AS n_false_starts
FROM changes GROUP BY 1, 2
