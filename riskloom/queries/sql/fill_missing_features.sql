-- uses: feature_cells, feature_scaling_check
SELECT row_no, split, list(coalesce(cell, train_min - 1, 0) ORDER BY feature_no) AS features,
       coalesce(list((cell IS NULL)::INT ORDER BY feature_no) FILTER (train_missing > 0), []) AS missing_flags,
       (count(*) - count(cell))::INT AS n_filled
FROM feature_cells JOIN feature_scaling_check USING (feature_name)
GROUP BY row_no, split
