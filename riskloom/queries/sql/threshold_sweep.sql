-- uses: usable_scores
SELECT run_id, threshold_pct::INT AS threshold_pct,
       count(*) FILTER (reaches AND defaulted = 1) AS tp, count(*) FILTER (reaches AND defaulted = 0) AS fp,
       count(*) FILTER (NOT reaches AND defaulted = 1) AS fn, count(*) FILTER (NOT reaches AND defaulted = 0) AS tn,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall, fp / greatest(fp + tn, 1) AS fpr,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT *, score >= threshold_pct / 100 AS reaches
      FROM (SELECT *, unnest(range(101)) AS threshold_pct FROM usable_scores))
GROUP BY run_id, threshold_pct
