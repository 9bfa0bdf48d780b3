-- uses: white_space
-- Raw loans with their text stripped and lower-cased.
SELECT row_no, loan_id, age, income, loan_amount, credit_score, months_employed, num_credit_lines, interest_rate,
       loan_term, dtiratio,
       lower(regexp_replace(COLUMNS('^has_|education|employment_type|marital_status|loan_purpose'), padding, '', 'g')),
       defaulted
FROM (SELECT *, (SELECT padding FROM white_space) AS padding FROM loan_applications)
