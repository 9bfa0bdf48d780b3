-- uses: normalize_column_names
SELECT file_name, list(column_name ORDER BY column_no) AS names FROM normalize_column_names GROUP BY file_name
