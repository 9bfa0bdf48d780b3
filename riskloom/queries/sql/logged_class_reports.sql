-- uses: stream_latest_metric_values
SELECT run_id, parts.class_name, max(metric_value) FILTER (parts.figure = 'precision') AS precision,
       max(metric_value) FILTER (parts.figure = 'recall') AS recall,
       max(metric_value) FILTER (parts.figure = 'f1-score') AS f1,
       max(metric_value) FILTER (parts.figure = 'support') AS support, count(*) = 4 AS complete
FROM (SELECT *, regexp_extract(metric_name, '(?s)^class_(.+)_(precision|recall|f1-score|support)$',
                               ['class_name', 'figure']) AS parts
      FROM stream_latest_metric_values)
WHERE parts.class_name <> ''
GROUP BY run_id, parts.class_name
