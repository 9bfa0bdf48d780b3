-- uses: split_lines, file_headers
-- The data lines of readable files with their verdict. `picked` holds the id, the attributes and the label.
SELECT file_name, line_no, cells,
       list_transform(
           ['loan_id', 'age', 'income', 'loan_amount', 'credit_score', 'months_employed', 'num_credit_lines',
            'interest_rate', 'loan_term', 'dtiratio', 'has_mortgage', 'has_dependents', 'has_co_signer', 'education',
            'employment_type', 'marital_status', 'loan_purpose', 'default'],
           lambda name: cells[list_position(names, name)]) AS picked,
       CASE WHEN line_text = '' THEN 'empty'
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) > len(names) THEN 'too_long'
            WHEN list_bool_or(list_transform(picked, lambda f, i: f IS NOT NULL AND CASE
                WHEN i = 1 THEN NOT regexp_full_match(f, ' *[+-]?\d+ *') OR try_cast(f AS BIGINT) IS NULL
                WHEN i = 18 THEN NOT regexp_full_match(f, ' *[+-]?\d+ *') OR try_cast(f AS INT) IS NULL
                WHEN i <= 10 THEN NOT regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                                  OR isfinite(try_cast(f AS DOUBLE)) IS NOT TRUE
                ELSE false END)) THEN 'bad_number'
            ELSE 'accepted' END AS verdict
FROM split_lines JOIN file_headers USING (file_name)
WHERE line_no <> 1
