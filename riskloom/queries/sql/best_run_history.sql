-- uses: run_records
WITH bests AS (
    SELECT * FROM run_records WHERE finished_at IS NOT NULL AND isfinite(roc_auc)
    QUALIFY (roc_auc <= max(roc_auc) OVER (PARTITION BY experiment ORDER BY finished_at, run_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
)
SELECT experiment, (row_number() OVER in_turn)::INT AS best_no, run_id, model_name, roc_auc, finished_at AS best_from,
       lead(finished_at) OVER in_turn AS best_until, lag(run_id) OVER in_turn AS previous_run_id
FROM bests
WINDOW in_turn AS (PARTITION BY experiment ORDER BY finished_at, run_id)
