-- uses: best_points, run_areas
SELECT run_id, positives, negatives, threshold, roc_auc, (tp + negatives - fp) / (positives + negatives) AS accuracy,
       tp / greatest(tp + fp, 1) AS precision, tp / positives AS recall, 2 * tp / (tp + fp + positives) AS f1
FROM run_areas LEFT JOIN (SELECT run_id, threshold, tp, fp FROM best_points) USING (run_id)
