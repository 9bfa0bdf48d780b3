-- uses: category_levels, message_cells
SELECT source_column AS column_name, level AS category_level, count(*) AS n_messages, min(submitted_at) AS first_seen,
       max(submitted_at) AS last_seen, min(message_id) AS first_message_id
FROM message_cells ANTI JOIN category_levels known ON known.column_name = source_column AND known.category_level = level
WHERE level IS NOT NULL
GROUP BY source_column, level
