-- A JSON value is compared as the sorted list of its paths and leaves, with numbers read as doubles.
WITH documents AS @current_documents, keyed AS (
  SELECT *, json_extract(document, '$.experiment_identity.' || name) AS found
  FROM (SELECT *, unnest(['dataset_sha256', 'train_indices_sha256', 'test_indices_sha256',
                          'test_size', 'random_state', 'target_mapping']) AS name FROM documents)
), flattened AS (
  SELECT *, (SELECT list([fullkey, CASE WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (atom::DOUBLE + 0)::VARCHAR
                                        ELSE type || coalesce(atom::VARCHAR, '') END] ORDER BY fullkey)
             FROM json_tree(found)) AS content
  FROM keyed
), compared AS (
  SELECT run_id, own.artifact_name, own.artifact_id, own.document, count(declared.found) AS declared_keys,
         list(name ORDER BY name) FILTER (own.found IS NULL) AS absent,
         list(name ORDER BY name) FILTER (own.content <> declared.content) AS unequal
  FROM flattened own LEFT JOIN (FROM flattened WHERE artifact_name = 'split_manifest') declared USING (run_id, name)
  WHERE own.artifact_name IN ('baseline', 'tuned', 'pruned', 'weighted') GROUP BY ALL
)
SELECT run_id, artifact_name, artifact_id,
       CASE WHEN declared_keys < 6 THEN 'no_manifest' WHEN document IS NULL THEN 'unreadable'
            WHEN json_type(document, '$.experiment_identity') IS DISTINCT FROM 'OBJECT' THEN 'no_identity'
            WHEN absent IS NOT NULL THEN 'missing_keys' WHEN unequal IS NOT NULL THEN 'mismatch'
              ELSE 'ok' END AS verdict,
       CASE verdict WHEN 'missing_keys' THEN absent WHEN 'mismatch' THEN unequal ELSE [] END AS bad_keys
FROM compared
