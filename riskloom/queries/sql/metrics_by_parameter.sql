-- uses: run_records, run_parameters
SELECT experiment, param_name, param_value, count(*) AS n_runs, avg(roc_auc) AS mean_roc_auc,
       max(roc_auc) AS best_roc_auc, first(run_id ORDER BY roc_auc DESC, run_id) AS best_run_id
FROM run_records JOIN run_parameters USING (run_id, experiment)
WHERE isfinite(roc_auc) AND param_value IS NOT NULL
GROUP BY ALL
