-- uses: usable_scores, run_areas
WITH placed AS (
    SELECT *,
           (rank() OVER rising + count(*) OVER rising - rank() OVER own_label - count(*) OVER own_label) / 2
               / if(defaulted = 1, negatives, positives) AS outranked_share,
           avg(defaulted) OVER (PARTITION BY run_id ORDER BY score DESC) AS precision_here
    FROM usable_scores JOIN run_areas USING (run_id)
    WHERE roc_auc IS NOT NULL
    WINDOW rising AS (PARTITION BY run_id ORDER BY score), own_label AS (PARTITION BY run_id, defaulted ORDER BY score)
)
SELECT run_id, positives, negatives, roc_auc,
       sqrt(var_samp(outranked_share) FILTER (defaulted = 1) / positives
            + var_samp(outranked_share) FILTER (defaulted = 0) / negatives) AS standard_error,
       avg(precision_here) FILTER (defaulted = 1) AS average_precision,
       if(standard_error IS NULL, NULL, greatest(roc_auc - 1.959963984540054 * standard_error, 0)) AS lower_95,
       if(standard_error IS NULL, NULL, least(roc_auc + 1.959963984540054 * standard_error, 1)) AS upper_95
FROM placed
GROUP BY run_id, positives, negatives, roc_auc
