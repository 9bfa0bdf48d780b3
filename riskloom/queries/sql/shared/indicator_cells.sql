-- uses: clean_applications, category_levels
-- One row per cleaned loan and indicator.
WITH indicators AS (
    SELECT *, row_number() OVER (ORDER BY list_position(
        ['education', 'employment_type', 'marital_status', 'loan_purpose'], column_name), level_no) AS indicator_no
    FROM category_levels WHERE level_no > 0
)
SELECT row_no, indicator_no, feature_name, column_name, category_level,
       (level IS NOT DISTINCT FROM category_level)::INT AS cell
FROM (SELECT * FROM clean_applications
      UNPIVOT INCLUDE NULLS (level FOR column_name IN (education, employment_type, marital_status, loan_purpose)))
JOIN indicators USING (column_name)
