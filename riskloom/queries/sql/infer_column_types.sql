-- uses: normalize_column_names, judged_lines
WITH column_cells AS (
    SELECT file_name, column_no, column_name, line_no, cells[column_no] AS cell
    FROM normalize_column_names
    LEFT JOIN (SELECT * FROM judged_lines WHERE verdict IN ('accepted', 'bad_number')) USING (file_name)
)
SELECT file_name, column_no, column_name,
       CASE WHEN count(cell) = count(line_no) AND bool_and(regexp_full_match(cell, ' *[+-]?\d+ *')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) IS NOT FALSE
                THEN 'float'
            WHEN bool_and(cell IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) THEN 'boolean'
            ELSE 'text' END AS inferred_type,
       count(cell) AS n_values, count(line_no) - count(cell) AS n_null
FROM column_cells
GROUP BY file_name, column_no, column_name
