-- uses: feature_cells
WITH cells AS (
    SELECT * FROM feature_cells JOIN label_rows USING (row_no)
    WHERE split = 'train' AND defaulted IN (0, 1)
    QUALIFY count(cell) OVER (PARTITION BY row_no) = 24
), by_label AS (
    SELECT a.defaulted, a.feature_name AS feature_a, b.feature_name AS feature_b, count(*) AS n_rows,
           avg(a.cell) AS mean_a, avg(b.cell) AS mean_b, covar_samp(a.cell, b.cell) AS covariance
    FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.feature_no <= b.feature_no
    GROUP BY ALL
)
SELECT *, sum(covariance * (n_rows - 1)) OVER pair / nullif(sum(n_rows - 1) OVER pair, 0) AS pooled_covariance
FROM by_label
WINDOW pair AS (PARTITION BY feature_a, feature_b)
