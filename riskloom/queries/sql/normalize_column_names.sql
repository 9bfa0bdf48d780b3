-- uses: split_lines, white_space
WITH cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS raw_name,
           (SELECT padding FROM white_space) AS padding
    FROM split_lines WHERE line_no = 1 AND content <> ''
)
SELECT file_name, column_no, raw_name,
       lower(regexp_replace(regexp_replace(regexp_replace(raw_name, padding, '', 'g'), '[ /-]', '_', 'g'),
                            '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS column_name,
       row_number() OVER (PARTITION BY file_name, column_name ORDER BY column_no) > 1 AS collides
FROM cells
