-- uses: logged_values
SELECT run_id, experiment, model_name, finished_at,
       if(logged['optimal_threshold'] IS NULL, 'default', 'optimal') AS decision_rule,
       logged['optimal_threshold'] AS threshold, roc_auc,
       coalesce(logged['accuracy_optimal'], logged['accuracy']) AS accuracy,
       coalesce(logged['precision_optimal'], logged['precision']) AS precision,
       coalesce(logged['recall_optimal'], logged['recall']) AS recall,
       coalesce(logged['f1_score_optimal'], logged['f1_score']) AS f1, coalesce(n_metrics, 0) AS n_metrics
FROM training_runs LEFT JOIN logged_values USING (run_id)
WHERE run_status = 'FINISHED'
