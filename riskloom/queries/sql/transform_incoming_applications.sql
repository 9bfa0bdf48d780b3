-- uses: fit_feature_spec, category_levels, message_cells
WITH unseen AS (
    SELECT message_id, count(*) AS n_unseen
    FROM message_cells ANTI JOIN category_levels ON column_name = source_column AND category_level = level
    WHERE level IS NOT NULL
    GROUP BY message_id
)
SELECT message_id, loan_id,
       list((if(is_category, (level IS NOT DISTINCT FROM category_level)::INT, number) - mean) / deviation
            ORDER BY feature_no) AS features,
       coalesce(n_unseen, 0)::INT AS n_unseen
FROM message_cells JOIN fit_feature_spec USING (source_column) LEFT JOIN unseen USING (message_id)
GROUP BY ALL
