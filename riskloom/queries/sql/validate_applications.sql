-- uses: uniform_loans
WITH kinds(kind, names) AS (
    VALUES ('number', ['age', 'income', 'loan_amount', 'credit_score', 'months_employed', 'num_credit_lines',
                       'interest_rate', 'loan_term', 'dtiratio']),
           ('flag', ['has_mortgage', 'has_dependents', 'has_co_signer']),
           ('label', ['defaulted']),
           ('other', ['loan_id', 'education', 'employment_type', 'marital_status', 'loan_purpose'])
), checks AS (
    SELECT 'missing' AS check_name, kind, unnest(names) AS column_name FROM kinds
    UNION ALL
    SELECT CASE kind WHEN 'number' THEN 'infinite' WHEN 'flag' THEN 'unmapped' ELSE 'not_binary' END,
           kind, unnest(names)
    FROM kinds WHERE kind <> 'other'
), cells AS (
    SELECT * FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM uniform_loans)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), outcomes AS (
    SELECT check_name, column_name, row_no,
           CASE check_name WHEN 'missing' THEN coalesce(cell, '') = '' OR (kind = 'number' AND cell LIKE '%nan')
                           WHEN 'infinite' THEN cell LIKE '%inf'
                           WHEN 'unmapped' THEN cell NOT IN ('', 'yes', 'no')
                           ELSE cell NOT IN ('0', '1') END AS fails
    FROM checks LEFT JOIN cells USING (column_name)
)
SELECT check_name, column_name, count(row_no) FILTER (fails) AS n_failed,
       n_failed / greatest(count(row_no), 1) AS failed_share, min(row_no) FILTER (fails) AS first_row_no
FROM outcomes
GROUP BY check_name, column_name
