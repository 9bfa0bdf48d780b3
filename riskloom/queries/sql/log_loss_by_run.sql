-- uses: usable_scores
SELECT run_id, count(*) AS n_rows, avg(loss) AS log_loss,
       (avg(loss) FILTER (defaulted = 0) + avg(loss) FILTER (defaulted = 1)) / 2 AS balanced_log_loss,
       sum(loss * (1 + 6 * defaulted)) / sum(1 + 6 * defaulted) AS weighted_log_loss,
       count(*) FILTER (chance <> limited) AS n_limited
FROM (SELECT *, if(defaulted = 1, score, 1 - score) AS chance, greatest(1e-15, least(chance, 1)) AS limited,
             -ln(limited) AS loss
      FROM usable_scores)
GROUP BY run_id
