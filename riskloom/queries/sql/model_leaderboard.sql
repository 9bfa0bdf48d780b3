-- uses: read_metric_files, save_model_metrics
WITH models AS (
    SELECT model_name, run_id, n_runs, CASE WHEN isfinite(roc_auc) THEN roc_auc END AS roc_auc,
           CASE WHEN isfinite(f1) THEN f1 WHEN isfinite(f1_score) THEN f1_score END AS f1
    FROM save_model_metrics
    JOIN (SELECT file_id, try_cast(try(json_extract(body, '$.f1_score'))::VARCHAR AS DOUBLE) AS f1_score
          FROM metric_files) USING (file_id)
    JOIN (SELECT model_name, count(DISTINCT run_id) AS n_runs FROM read_metric_files GROUP BY ALL) USING (model_name)
)
SELECT *, CASE WHEN roc_auc IS NOT NULL THEN rank() OVER (ORDER BY roc_auc DESC NULLS LAST) END::INT AS model_rank,
       roc_auc IS NOT NULL AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name) = 1 AS is_best
FROM models
