-- uses: clean_applications, indicator_cells
WITH plain_features AS (
    SELECT unnest(range(1, 13)) AS feature_no,
           unnest(['age', 'income', 'loan_amount', 'credit_score', 'months_employed', 'num_credit_lines',
                   'interest_rate', 'loan_term', 'dtiratio', 'has_mortgage', 'has_dependents', 'has_co_signer']) AS name
), plain_cells AS (
    SELECT * FROM (
        SELECT COLUMNS(* EXCLUDE (education, employment_type, marital_status, loan_purpose))::DOUBLE
        FROM clean_applications
    ) UNPIVOT (cell FOR name IN (COLUMNS(*)))
), cells AS (
    SELECT feature_no, name AS feature_name, name AS source_column, NULL AS category_level, cell
    FROM plain_features LEFT JOIN plain_cells USING (name)
    UNION ALL
    SELECT 12 + indicator_no, feature_name, column_name, category_level, cell FROM indicator_cells
)
SELECT feature_no::INT AS feature_no, feature_name, source_column, category_level, count(cell) AS n_values,
       avg(cell) AS mean, if(min(cell) = max(cell), 1, stddev_pop(cell)) AS deviation
FROM cells
GROUP BY ALL
