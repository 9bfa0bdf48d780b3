-- uses: feature_cells
SELECT split, row_number() OVER (PARTITION BY split ORDER BY row_no) AS row_position, defaulted,
       list(cell ORDER BY feature_no) AS features
FROM feature_cells JOIN label_rows USING (row_no)
WHERE split IN ('train', 'test')
GROUP BY split, row_no, defaulted
