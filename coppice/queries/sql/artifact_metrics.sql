SELECT run_id, artifact_name AS model_name, section_name, entry.key AS metric,
       TRY_CAST(entry.value AS DOUBLE) AS metric_value
FROM (SELECT *, unnest(['metrics', 'tree_complexity']) AS section_name FROM @current_documents
      WHERE artifact_name IN ('baseline', 'tuned', 'pruned', 'weighted')),
     LATERAL json_each(json_extract(record, '$.' || section_name)) AS entry
WHERE json_type(record, '$.' || section_name) = 'OBJECT' AND entry.type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
