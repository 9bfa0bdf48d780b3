-- uses: usable_scores, best_points
WITH decisions AS (
    SELECT run_id, 'default' AS decision_rule, 0.5::DOUBLE AS threshold, defaulted, (score > 0.5)::INT AS decision
    FROM usable_scores
    UNION ALL
    SELECT run_id, 'optimal', threshold, defaulted, (score >= threshold)::INT
    FROM usable_scores JOIN best_points USING (run_id)
)
SELECT run_id, decision_rule, actual, predicted, threshold,
       count(*) FILTER (defaulted = actual AND decision = predicted) AS n_rows,
       n_rows / nullif(count(*) FILTER (defaulted = actual), 0) AS actual_share
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM decisions)
GROUP BY run_id, decision_rule, actual, predicted, threshold
