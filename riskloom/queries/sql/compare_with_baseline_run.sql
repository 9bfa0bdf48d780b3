-- uses: usable_scores
WITH latest AS (
    SELECT * FROM usable_scores WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, loan_id ORDER BY scored_at DESC, score DESC, defaulted DESC) = 1
), shared AS (
    SELECT run.run_id, base.run_id AS baseline_run_id, base.defaulted,
           (run.score > 0.5)::INT = base.defaulted AS run_right, (base.score > 0.5)::INT = base.defaulted AS base_right,
           (rank() OVER by_run + count(*) OVER by_run) / 2 AS run_rank,
           (rank() OVER by_base + count(*) OVER by_base) / 2 AS base_rank
    FROM latest run JOIN latest base ON run.loan_id = base.loan_id AND run.run_id <> base.run_id
    WHERE base.run_id = (SELECT run_id FROM latest GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1)
    WINDOW by_run AS (PARTITION BY run.run_id ORDER BY run.score),
           by_base AS (PARTITION BY run.run_id ORDER BY base.score)
)
SELECT run_id, baseline_run_id, count(*) AS n_shared, count(*) FILTER (defaulted = 1) AS positives,
       (sum(run_rank * defaulted) - positives * (positives + 1) / 2)
           / nullif(positives * (n_shared - positives), 0) AS roc_auc,
       (sum(base_rank * defaulted) - positives * (positives + 1) / 2)
           / nullif(positives * (n_shared - positives), 0) AS baseline_roc_auc,
       count(*) FILTER (run_right AND NOT base_right) AS only_run_right,
       count(*) FILTER (base_right AND NOT run_right) AS only_baseline_right
FROM shared
GROUP BY run_id, baseline_run_id
