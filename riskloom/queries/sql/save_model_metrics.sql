-- uses: read_metric_files
SELECT model_name, file_id, written_at, run_id, threshold, roc_auc, accuracy, "precision", recall, f1
FROM read_metric_files WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY written_at DESC, file_id DESC) = 1
