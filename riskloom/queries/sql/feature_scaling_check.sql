-- uses: feature_list, feature_cells
WITH train AS (
    SELECT feature_name, count(cell) AS train_values, count(row_no) - count(cell) AS train_missing,
           avg(cell) AS train_mean, stddev_pop(cell) AS train_deviation, min(cell) AS train_min, max(cell) AS train_max
    FROM feature_list LEFT JOIN (SELECT * FROM feature_cells WHERE split = 'train') USING (feature_name)
    GROUP BY feature_name
)
SELECT train.*, count(cell) AS test_values, count(row_no) - count(cell) AS test_missing, avg(cell) AS test_mean,
       stddev_pop(cell) AS test_deviation, count(*) FILTER (cell < train_min OR cell > train_max) AS test_outside
FROM train LEFT JOIN (SELECT * FROM feature_cells WHERE split = 'test') USING (feature_name)
GROUP BY ALL
