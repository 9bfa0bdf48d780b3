SELECT run_id, count(DISTINCT round_no) AS n_rounds, max(round_no) AS last_round,
       last(test_loss ORDER BY round_no) AS last_loss, first(round_no ORDER BY test_loss, round_no) AS best_round,
       min(test_loss) AS best_loss, last_round - best_round >= 50 AS should_stop
FROM boost_losses
WHERE isfinite(test_loss)
GROUP BY run_id
