-- uses: feature_cells
WITH RECURSIVE models AS (
    SELECT model_id, model_kind, intercept, threshold, list(DISTINCT tree_no) AS trees
    FROM saved_models JOIN tree_nodes USING (model_id)
    WHERE model_kind IN ('forest', 'boost')
    GROUP BY ALL
), pairs AS (
    SELECT row_no, model.* FROM (SELECT row_no, unnest((SELECT list(m) FROM models m)) AS model FROM feature_rows)
), walks AS (
    SELECT row_no, model_id, unnest(trees) AS tree_no, 1::BIGINT AS node_no FROM pairs
    UNION ALL
    SELECT row_no, model_id, tree_no,
           2 * node_no + CASE WHEN cell IS NULL THEN missing_left IS NOT TRUE
                              WHEN NOT isnan(cut) THEN cell > cut END::INT
    FROM walks JOIN tree_nodes USING (model_id, tree_no, node_no) JOIN feature_cells USING (row_no, feature_name)
), leaves AS (
    SELECT row_no, model_id, count(*) AS n_leaves, sum(leaf_value ORDER BY tree_no) AS total
    FROM walks JOIN tree_nodes USING (model_id, tree_no, node_no)
    WHERE feature_name IS NULL AND NOT isnan(leaf_value)
    GROUP BY ALL
)
SELECT model_id, row_no,
       CASE WHEN n_leaves = len(trees)
            THEN if(model_kind = 'forest', total / n_leaves, 1 / (1 + exp(-intercept - total))) END AS score,
       (score >= threshold)::INT AS prediction
FROM pairs LEFT JOIN leaves USING (row_no, model_id)
