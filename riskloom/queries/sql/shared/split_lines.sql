-- Every CSV line with its unquoted `fields` (null if its quoting is broken), and as `cells` without null tokens.
SELECT *,
       CASE WHEN regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
           regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
           lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) END AS fields,
       list_transform(fields, lambda f: CASE WHEN f NOT IN (
           '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A',
           '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN f END) AS cells
FROM (SELECT *, if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS content FROM dataset_lines)
