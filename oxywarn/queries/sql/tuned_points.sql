SELECT study_id, fold, model, target_recall, c.threshold AS found,
       coalesce(c.threshold, 0.5) AS threshold, precision, recall
FROM (SELECT *, unnest([0.65, 0.7, 0.75, 0.8, 0.85, 0.9])::DOUBLE AS target_recall
      FROM (SELECT DISTINCT study_id, fold, model FROM {model_scores}))
LEFT JOIN (SELECT *
           FROM (SELECT *, unnest([0.65, 0.7, 0.75, 0.8, 0.85, 0.9])::DOUBLE AS target_recall
                 FROM {model_curves} WHERE split = 'train')
           WHERE recall >= target_recall
           QUALIFY row_number() OVER (PARTITION BY study_id, fold, model, target_recall
                                      ORDER BY precision DESC, recall DESC) = 1) c
    USING (study_id, fold, model, target_recall)
