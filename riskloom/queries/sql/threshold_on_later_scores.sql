-- uses: usable_scores
WITH cuts AS (
    SELECT run_id, list_sort(list(DISTINCT scored_at))[ceil(count(DISTINCT scored_at) / 2)::INT] AS cut_at
    FROM usable_scores GROUP BY run_id
), early_points AS (
    SELECT run_id, cut_at, score, sum(defaulted) OVER run AS positives, sum(1 - defaulted) OVER run AS negatives,
           sum(defaulted) OVER falling * negatives - sum(1 - defaulted) OVER falling * positives AS j
    FROM usable_scores JOIN cuts USING (run_id)
    WHERE scored_at <= cut_at
    WINDOW run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY score DESC)
), chosen AS (
    SELECT run_id, cut_at, if(j > 0, score, 'inf'::DOUBLE) AS threshold FROM early_points
    WHERE positives > 0 AND negatives > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY j DESC, score DESC) = 1
), halves AS (
    SELECT run_id, scored_at > cut_at AS is_later, count(*) AS n, avg((predicted = defaulted)::INT) AS accuracy,
           coalesce(avg(defaulted) FILTER (predicted = 1), 0) AS precision,
           coalesce(avg(predicted) FILTER (defaulted = 1), 0) AS recall,
           2 * sum(predicted * defaulted) / greatest(sum(predicted + defaulted), 1) AS f1
    FROM (SELECT *, (score >= threshold)::INT AS predicted FROM usable_scores JOIN chosen USING (run_id))
    GROUP BY ALL
)
SELECT run_id, cut_at, early.n AS n_early, later.n AS n_later, threshold, early.f1 AS early_f1, later.accuracy,
       later."precision", later.recall, later.f1
FROM chosen JOIN halves early USING (run_id) JOIN halves later USING (run_id)
WHERE later.is_later AND NOT early.is_later
