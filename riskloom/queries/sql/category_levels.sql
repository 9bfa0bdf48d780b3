-- uses: clean_applications
SELECT column_name, category_level,
       (row_number() OVER (PARTITION BY column_name ORDER BY category_level) - 1)::INT AS level_no,
       CASE WHEN level_no > 0 THEN column_name || '_' || category_level END AS feature_name,
       count(*) AS n_rows, count(*) FILTER (defaulted = 1) AS n_defaulted
FROM clean_applications
     UNPIVOT (category_level FOR column_name IN (education, employment_type, marital_status, loan_purpose))
GROUP BY column_name, category_level
