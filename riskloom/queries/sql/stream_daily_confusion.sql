WITH judged AS (
    SELECT run_id, make_timestamp(epoch_us(scored_at))::DATE AS score_date,
           CASE WHEN isfinite(score) THEN [defaulted, (score > 0.5)::INT] END AS outcome
    FROM run_scores
)
SELECT run_id, score_date, count(*) FILTER (outcome = [1, 1]) AS tp, count(*) FILTER (outcome = [0, 1]) AS fp,
       count(*) FILTER (outcome = [1, 0]) AS fn, count(*) FILTER (outcome = [0, 0]) AS tn,
       count(*) - tp - fp - fn - tn AS n_unusable, (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM judged
GROUP BY run_id, score_date
