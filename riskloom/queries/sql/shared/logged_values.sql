-- uses: stream_latest_metric_values
-- Per run a map from metric name to its current value, and the run's AUC.
SELECT *, coalesce(logged['roc_auc_optimal'], logged['roc_auc']) AS roc_auc
FROM (SELECT run_id, map_from_entries(list((metric_name, metric_value))) AS logged, count(*) AS n_metrics
      FROM stream_latest_metric_values GROUP BY run_id)
