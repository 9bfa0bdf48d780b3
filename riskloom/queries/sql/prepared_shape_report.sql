-- uses: feature_cells
SELECT split, count(*) AS n_rows, count(*) FILTER (defaulted = 0) AS n_label_0,
       count(*) FILTER (defaulted = 1) AS n_label_1, count(*) FILTER (defaulted NOT IN (0, 1)) AS n_other_label,
       count(*) FILTER (defaulted IS NULL) AS n_unlabelled, count(*) FILTER (n_present < 24) AS n_incomplete,
       24 AS feature_count, n_label_1 / nullif(n_label_0 + n_label_1, 0) AS default_rate,
       (SELECT count(*) FROM label_rows ANTI JOIN feature_rows USING (row_no)) AS n_orphan_labels
FROM (SELECT row_no, split, count(cell) AS n_present FROM feature_cells GROUP BY ALL)
LEFT JOIN label_rows USING (row_no)
GROUP BY split
