-- uses: cleaned_messages
-- One row per message and attribute: a number or flag as `number`, a category as `level`.
SELECT message_id, loan_id, submitted_at, source_column, number, NULL AS level, false AS is_category
FROM (SELECT * REPLACE (has_mortgage::DOUBLE AS has_mortgage, has_dependents::DOUBLE AS has_dependents,
                        has_co_signer::DOUBLE AS has_co_signer) FROM cleaned_messages)
     UNPIVOT INCLUDE NULLS (number FOR source_column IN (
         age, income, loan_amount, credit_score, months_employed, num_credit_lines, interest_rate, loan_term, dtiratio,
         has_mortgage, has_dependents, has_co_signer))
UNION ALL
SELECT message_id, loan_id, submitted_at, source_column, NULL, level, true
FROM cleaned_messages
     UNPIVOT INCLUDE NULLS (level FOR source_column IN (education, employment_type, marital_status, loan_purpose))
