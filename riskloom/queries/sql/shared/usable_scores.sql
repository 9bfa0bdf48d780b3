SELECT * FROM run_scores WHERE defaulted IN (0, 1) AND isfinite(score)
