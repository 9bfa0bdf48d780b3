-- uses: usable_scores, run_areas
WITH banded AS (
    SELECT *, ceil(10 * count(*) OVER (PARTITION BY run_id ORDER BY score DESC) / (positives + negatives)) AS band
    FROM usable_scores JOIN run_areas USING (run_id)
    WHERE roc_auc IS NOT NULL
)
SELECT run_id, band::INT AS band_no, count(*) AS n_rows, sum(defaulted)::BIGINT AS n_defaulted,
       min(score) AS lowest_score, max(score) AS highest_score, avg(defaulted) AS default_rate,
       default_rate / (positives / (positives + negatives)) AS lift,
       sum(sum(defaulted)) OVER riskier / positives AS captured_share,
       sum(sum(1 - defaulted)) OVER riskier / negatives AS declined_good_share
FROM banded
GROUP BY run_id, band, positives, negatives
WINDOW riskier AS (PARTITION BY run_id ORDER BY band)
