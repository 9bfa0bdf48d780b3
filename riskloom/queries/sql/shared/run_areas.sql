-- uses: usable_scores
-- Label totals and the AUC, from the rank sum of the positives.
SELECT run_id, count(*) FILTER (defaulted = 1) AS positives, count(*) FILTER (defaulted = 0) AS negatives,
       (sum(mid_rank * defaulted) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
      FROM usable_scores WINDOW rising AS (PARTITION BY run_id ORDER BY score))
GROUP BY run_id
