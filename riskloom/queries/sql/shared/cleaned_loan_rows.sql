-- uses: uniform_loans
-- Every raw loan with cleaned values, repeats included.
SELECT row_no, loan_id,
       list_filter(
           [COLUMNS('^(age|income|loan_amount|credit_score|months_.*|num_.*|interest_rate|loan_term|dtiratio)$')],
           lambda x: isfinite(x))[1],
       MAP {'yes': true, 'no': false}[COLUMNS('^has_')],
       education, employment_type, marital_status, loan_purpose, defaulted
FROM uniform_loans
