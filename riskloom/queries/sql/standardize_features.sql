-- uses: feature_cells, feature_scaling_check
SELECT row_no, split,
       list((cell - train_mean) / if(train_min = train_max, 1, train_deviation) ORDER BY feature_no) AS features
FROM feature_cells JOIN feature_scaling_check USING (feature_name)
GROUP BY row_no, split
