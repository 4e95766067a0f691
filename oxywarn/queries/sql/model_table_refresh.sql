-- with finite_samples as sample_revision_merge
SELECT *, case_id IN (SELECT case_id FROM sample_revisions) AS refreshed FROM {model_table}
