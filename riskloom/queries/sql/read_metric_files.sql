WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM metric_files
), records AS (
    SELECT file_id, written_at,
           CASE WHEN json_type(document, '$.model_name') = 'VARCHAR' AND json_type(document, '$.run_id') = 'VARCHAR'
                THEN document END AS record,
           list_transform(
               ['$.threshold', '$.roc_auc', '$.accuracy', '$.precision', '$.recall', '$.f1', '$.f1_score'],
               lambda path: CASE WHEN json_type(record, path) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                                 THEN nullif(json_extract_string(record, path)::DOUBLE, 'nan'::DOUBLE) END) AS figures
    FROM documents
)
SELECT file_id, written_at, record IS NOT NULL AS is_valid, json_extract_string(record, '$.model_name') AS model_name,
       json_extract_string(record, '$.run_id') AS run_id,
       CASE WHEN is_valid THEN if(figures[1] IS NULL, 'default', 'optimal') END AS decision_rule,
       figures[1] AS threshold, figures[2] AS roc_auc, figures[3] AS accuracy, figures[4] AS precision,
       figures[5] AS recall, coalesce(figures[6], figures[7]) AS f1
FROM records
