-- uses: feature_list, message_cells
SELECT feature_name, count(number) AS n_values, count(message_id) - count(number) AS n_missing, avg(number) AS mean,
       if(min(number) = max(number), 1, stddev_pop(number)) AS deviation
FROM feature_list LEFT JOIN message_cells ON source_column = feature_name
WHERE feature_no <= 12
GROUP BY feature_name
