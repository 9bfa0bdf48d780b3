-- uses: usable_scores, best_points, uniform_loans
WITH levels AS (
    SELECT loan_id, column_name, category_level
    FROM (SELECT * FROM uniform_loans QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY row_no) = 1)
         UNPIVOT (category_level FOR column_name IN (education, employment_type, marital_status, loan_purpose))
), ranked AS (
    SELECT run_id, column_name, category_level, defaulted, score >= threshold AS reaches,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM usable_scores JOIN best_points USING (run_id) JOIN levels USING (loan_id)
    WINDOW rising AS (PARTITION BY run_id, column_name, category_level ORDER BY score)
)
SELECT run_id, column_name, category_level, count(*) AS n_rows, count(*) FILTER (defaulted = 1) AS positives,
       (sum(mid_rank * defaulted) - positives * (positives + 1) / 2)
           / nullif(positives * (n_rows - positives), 0) AS roc_auc,
       coalesce(avg(defaulted) FILTER (reaches), 0) AS precision,
       coalesce(avg(reaches::INT) FILTER (defaulted = 1), 0) AS recall
FROM ranked
GROUP BY run_id, column_name, category_level
