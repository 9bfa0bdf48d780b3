-- uses: file_headers, judged_lines
SELECT file_name,
       list_filter(['default', 'education', 'employment_type', 'has_co_signer', 'has_dependents', 'has_mortgage',
                    'loan_purpose', 'marital_status'], lambda name: NOT list_contains(names, name)) AS missing_columns,
       count(*) FILTER (verdict = 'empty') AS n_empty, count(*) FILTER (verdict = 'bad_quoting') AS n_bad_quoting,
       count(*) FILTER (verdict = 'too_long') AS n_too_long, count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
       count(*) FILTER (verdict = 'accepted') AS n_accepted, len(missing_columns) = 0 AND n_accepted > 0 AS usable
FROM file_headers LEFT JOIN judged_lines USING (file_name)
GROUP BY file_name, names
