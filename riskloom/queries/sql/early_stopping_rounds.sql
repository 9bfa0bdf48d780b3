WITH marked AS (
    SELECT *, (test_loss >= min(test_loss) OVER (PARTITION BY run_id ORDER BY round_no
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           IS NOT TRUE AS is_best
    FROM (SELECT DISTINCT run_id, round_no, test_loss FROM boost_losses WHERE isfinite(test_loss))
), waits AS (
    SELECT *, round_no - max(round_no) FILTER (is_best) OVER (PARTITION BY run_id ORDER BY round_no) AS waited
    FROM marked
), stops AS (
    SELECT run_id, bool_or(waited >= 50) AS stopped_early,
           coalesce(min(round_no) FILTER (waited >= 50), max(round_no)) AS stop_round
    FROM waits GROUP BY run_id
)
SELECT run_id, stopped_early, stop_round, max(round_no) FILTER (is_best AND round_no <= stop_round) AS best_round,
       min(test_loss) FILTER (round_no <= stop_round) AS best_loss, max(round_no) FILTER (is_best) AS lowest_round,
       min(test_loss) AS lowest_loss
FROM marked JOIN stops USING (run_id)
GROUP BY ALL
