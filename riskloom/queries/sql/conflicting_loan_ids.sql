-- uses: clean_applications
WITH distinct_cells AS (
    SELECT DISTINCT *
    FROM (SELECT loan_id, COLUMNS(* EXCLUDE (row_no, loan_id, copies))::VARCHAR FROM clean_applications)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (loan_id))))
), differing AS (
    SELECT loan_id, list(column_name ORDER BY column_name) AS differing_columns
    FROM (SELECT loan_id, column_name FROM distinct_cells GROUP BY ALL
          HAVING count(DISTINCT [if(cell = '-0.0', '0.0', cell)]) > 1)
    GROUP BY loan_id
)
SELECT loan_id, count(*) AS n_versions, sum(copies)::BIGINT AS n_rows, min(row_no) AS first_row_no, differing_columns,
       count(DISTINCT defaulted) FILTER (defaulted IN (0, 1)) = 2 AS label_conflict
FROM clean_applications JOIN differing USING (loan_id)
GROUP BY loan_id, differing_columns
