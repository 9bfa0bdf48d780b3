SELECT run_id, metric_name, first(metric_value ORDER BY logged_at DESC, metric_value DESC) AS metric_value,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at, count(*) AS n_logged,
       count(DISTINCT metric_value) > 1 AS changed
FROM run_metrics
WHERE NOT isnan(metric_value)
GROUP BY run_id, metric_name
