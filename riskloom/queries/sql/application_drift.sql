-- uses: loan_cells, message_cells
WITH bands AS (
    SELECT source_column, count(*) AS n_known, max(number) AS highest, histogram(level) AS level_counts,
           list(number ORDER BY number) FILTER (number IS NOT NULL) AS sorted
    FROM loan_cells GROUP BY source_column
), ends AS (
    SELECT * EXCLUDE (sorted), list_distinct(
        list_filter(list_transform(range(1, 10), lambda i: sorted[(i * len(sorted) + 9) // 10]), lambda x: x < highest)
    ) AS deciles
    FROM bands
), counts AS (
    SELECT date_trunc('month', submitted_at AT TIME ZONE 'UTC')::DATE AS month, source_column,
           CASE WHEN number IS NULL AND level IS NULL THEN 'missing'
                WHEN is_category THEN if(100 * level_counts[level] >= n_known, 'level ' || level, 'other')
                WHEN source_column LIKE 'has%' THEN number::VARCHAR
                ELSE coalesce(len(list_filter(deciles, lambda x: x < number)), 0)::VARCHAR END AS band,
           count(*) AS n
    FROM (FROM loan_cells UNION ALL BY NAME FROM message_cells) LEFT JOIN ends USING (source_column)
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY month, source_column) AS share FROM counts
), pairs AS (
    SELECT month, source_column, n, greatest(now.share, 1e-4) AS actual, greatest(known.share, 1e-4) AS expected
    FROM (SELECT DISTINCT month, source_column FROM shares WHERE month IS NOT NULL)
    JOIN (SELECT DISTINCT source_column, band FROM shares) USING (source_column)
    LEFT JOIN shares AS now USING (month, source_column, band)
    LEFT JOIN (SELECT source_column, band, share FROM shares WHERE month IS NULL) AS known USING (source_column, band)
)
SELECT month, source_column AS column_name, sum(n)::BIGINT AS n_messages,
       sum((actual - expected) * ln(actual / expected)) AS stability_index,
       if(stability_index >= 0.25, 'major', if(stability_index >= 0.1, 'moderate', 'none')) AS shift
FROM pairs
GROUP BY month, source_column
