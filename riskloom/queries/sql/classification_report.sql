-- uses: usable_scores
WITH classes AS (
    SELECT run_id, label::VARCHAR AS class_name,
           coalesce(avg((defaulted = label)::INT) FILTER (predicted = label), 0) AS precision,
           coalesce(avg((predicted = label)::INT) FILTER (defaulted = label), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (defaulted = label) AS support
    FROM (SELECT *, (score > 0.5)::INT AS predicted, unnest([0, 1]) AS label FROM usable_scores)
    GROUP BY run_id, label
)
SELECT * FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(support * "precision") / sum(support), sum(support * recall) / sum(support),
       sum(support * f1) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id
