-- uses: usable_scores, run_areas
SELECT run_id, positives, negatives, roc_auc, avg((predicted = defaulted)::INT) AS accuracy,
       coalesce(avg(defaulted) FILTER (predicted = 1), 0) AS precision,
       coalesce(avg(predicted) FILTER (defaulted = 1), 0) AS recall,
       2 * sum(predicted * defaulted) / greatest(sum(predicted + defaulted), 1) AS f1
FROM (SELECT *, (score > 0.5)::INT AS predicted FROM usable_scores) JOIN run_areas USING (run_id)
GROUP BY ALL
