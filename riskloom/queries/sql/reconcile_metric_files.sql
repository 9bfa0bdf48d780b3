-- uses: read_metric_files, logged_values
WITH saved AS (
    SELECT run_id, count(*) AS n_saved, last(roc_auc ORDER BY written_at, file_id) AS saved_roc_auc
    FROM read_metric_files WHERE is_valid GROUP BY run_id
)
SELECT run_id,
       CASE WHEN run_status IS NULL THEN 'no_finished_run'
            WHEN n_saved IS NULL THEN 'unsaved'
            WHEN (roc_auc IS NULL) <> (saved_roc_auc IS NULL) THEN 'differs'
            WHEN roc_auc <> saved_roc_auc AND abs(roc_auc - saved_roc_auc) > 1e-9 THEN 'differs'
            ELSE 'ok' END AS state,
       coalesce(n_saved, 0) AS n_files, roc_auc AS logged_roc_auc, saved_roc_auc
FROM (SELECT * FROM training_runs WHERE run_status = 'FINISHED')
FULL JOIN saved USING (run_id)
LEFT JOIN logged_values USING (run_id)
