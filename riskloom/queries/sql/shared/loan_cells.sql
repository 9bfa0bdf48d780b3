-- uses: clean_applications
-- One row per cleaned loan and attribute: a number or flag as `number`, a category as `level`.
SELECT row_no, defaulted, source_column, number, NULL AS level, false AS is_category
FROM (SELECT * REPLACE (has_mortgage::DOUBLE AS has_mortgage, has_dependents::DOUBLE AS has_dependents,
                        has_co_signer::DOUBLE AS has_co_signer) FROM clean_applications)
     UNPIVOT INCLUDE NULLS (number FOR source_column IN (
         age, income, loan_amount, credit_score, months_employed, num_credit_lines, interest_rate, loan_term, dtiratio,
         has_mortgage, has_dependents, has_co_signer))
UNION ALL
SELECT row_no, defaulted, source_column, NULL, level, true
FROM clean_applications
     UNPIVOT INCLUDE NULLS (level FOR source_column IN (education, employment_type, marital_status, loan_purpose))
