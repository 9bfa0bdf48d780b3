-- uses: clean_applications, indicator_cells
SELECT row_no, loan_id, coalesce(list(cell ORDER BY indicator_no) FILTER (cell IS NOT NULL), []) AS indicators,
       coalesce(list(feature_name ORDER BY indicator_no) FILTER (cell = 1), []) AS active_names
FROM clean_applications LEFT JOIN indicator_cells USING (row_no)
GROUP BY row_no, loan_id
