-- uses: white_space
-- Each message of the feed once, with cleaned values.
SELECT message_id, submitted_at, loan_id,
       list_filter(
           [COLUMNS('^(age|income|loan_amount|credit_score|months_.*|num_.*|interest_rate|loan_term|dtiratio)$')],
           lambda x: isfinite(x))[1],
       MAP {'yes': true, 'no': false}[lower(regexp_replace(COLUMNS('^has_'), padding, '', 'g'))],
       lower(regexp_replace(COLUMNS('education|employment_type|marital_status|loan_purpose'), padding, '', 'g'))
FROM (SELECT DISTINCT *, (SELECT padding FROM white_space) AS padding FROM incoming_applications)
