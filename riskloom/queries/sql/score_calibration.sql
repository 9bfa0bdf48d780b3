-- uses: usable_scores
SELECT run_id,
       CASE WHEN score < 0 THEN 0 WHEN score > 1 THEN 11 ELSE least(floor(score * 10) + 1, 10) END::INT AS band_no,
       count(*) AS n_rows, avg(score) AS mean_score,
       avg(defaulted) AS default_rate, avg((score - defaulted) ** 2) AS brier_score
FROM usable_scores
GROUP BY ALL
