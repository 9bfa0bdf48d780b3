-- uses: judged_lines
SELECT file_name, line_no, picked[1]::BIGINT AS loan_id, picked[2]::DOUBLE AS age, picked[3]::DOUBLE AS income,
       picked[4]::DOUBLE AS loan_amount, picked[5]::DOUBLE AS credit_score, picked[6]::DOUBLE AS months_employed,
       picked[7]::DOUBLE AS num_credit_lines, picked[8]::DOUBLE AS interest_rate, picked[9]::DOUBLE AS loan_term,
       picked[10]::DOUBLE AS dtiratio, picked[11] AS has_mortgage, picked[12] AS has_dependents,
       picked[13] AS has_co_signer, picked[14] AS education, picked[15] AS employment_type,
       picked[16] AS marital_status, picked[17] AS loan_purpose, picked[18]::INT AS defaulted
FROM judged_lines
WHERE verdict = 'accepted'
