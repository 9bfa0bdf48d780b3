-- uses: best_points
SELECT run_id, loan_id, defaulted, score, threshold, (score >= threshold)::INT AS prediction,
       CASE WHEN defaulted IN (0, 1) AND prediction IS NOT NULL
            THEN if(prediction = defaulted, 't', 'f') || if(prediction = 1, 'p', 'n') END AS outcome
FROM run_scores LEFT JOIN best_points USING (run_id)
WHERE isfinite(score)
