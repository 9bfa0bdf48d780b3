-- uses: usable_scores, run_areas
WITH points AS (
    SELECT DISTINCT run_id, score AS threshold, (sum(defaulted) OVER falling)::BIGINT AS tp,
           (sum(1 - defaulted) OVER falling)::BIGINT AS fp
    FROM usable_scores WINDOW falling AS (PARTITION BY run_id ORDER BY score DESC)
    UNION ALL
    SELECT run_id, 'inf'::DOUBLE, 0, 0 FROM run_areas
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC) - 1 AS point_no, threshold, tp, fp,
       tp / positives AS tpr, fp / negatives AS fpr
FROM points JOIN run_areas USING (run_id)
WHERE roc_auc IS NOT NULL
