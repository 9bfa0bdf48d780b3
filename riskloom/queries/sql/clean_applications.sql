-- uses: cleaned_loan_rows
SELECT min(row_no) AS row_no, * EXCLUDE (row_no), count(*) AS copies
FROM cleaned_loan_rows
GROUP BY ALL
