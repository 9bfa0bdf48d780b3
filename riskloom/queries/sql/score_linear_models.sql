-- uses: cleaned_messages, message_cells
WITH terms AS (
    SELECT model_id, term.*
    FROM (SELECT model_id, unnest(terms) AS term FROM saved_models) WHERE term IS NOT NULL
), sums AS (
    SELECT model_id, message_id, sum(part) AS total, count(part) AS n_parts
    FROM (
        SELECT model_id, message_id,
               weight * (if(is_category, coalesce(level = category_level, false)::INT, number) - center)
                   / if(spread = 0, 1, spread) AS part
        FROM terms JOIN message_cells USING (source_column)
        WHERE isfinite(weight) AND isfinite(center) AND isfinite(spread)
    )
    GROUP BY ALL
), pairs AS (
    SELECT message_id, loan_id, model.*
    FROM (SELECT *, unnest((SELECT list(m) FROM saved_models m WHERE model_kind = 'linear')) AS model
          FROM cleaned_messages)
)
SELECT model_id, message_id, loan_id,
       CASE WHEN coalesce(n_parts, 0) = coalesce(list_count(terms), 0)
            THEN 1 / (1 + exp(-intercept - coalesce(total, 0))) END AS score,
       (score > threshold)::INT AS prediction
FROM pairs LEFT JOIN sums USING (model_id, message_id)
