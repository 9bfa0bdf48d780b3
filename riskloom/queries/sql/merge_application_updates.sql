-- uses: cleaned_loan_rows, cleaned_messages
WITH known AS (
    SELECT * EXCLUDE (row_no) FROM cleaned_loan_rows WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY row_no) = 1
), updates AS (
    SELECT * FROM cleaned_messages WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY submitted_at DESC, message_id DESC) = 1
)
SELECT updates.loan_id, if(known.loan_id IS NULL, 'inserted', 'updated') AS origin,
       updates.* EXCLUDE (loan_id), defaulted
FROM updates LEFT JOIN known ON known.loan_id = updates.loan_id
UNION ALL BY NAME
SELECT 'kept' AS origin, * FROM known ANTI JOIN updates USING (loan_id)
