-- uses: read_dataset_csv, white_space
SELECT DISTINCT loan_id, age, income, loan_amount, credit_score, months_employed, num_credit_lines, interest_rate,
       loan_term, dtiratio,
       MAP {'yes': true, 'no': false}[lower(regexp_replace(COLUMNS('^has_'), padding, '', 'g'))],
       lower(regexp_replace(COLUMNS('education|employment_type|marital_status|loan_purpose'), padding, '', 'g')),
       defaulted
FROM (SELECT *, (SELECT padding FROM white_space) AS padding FROM read_dataset_csv)
