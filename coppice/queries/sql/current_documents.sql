-- The current artifacts with their parsed document, null if unreadable, and their result record.
SELECT *, CASE WHEN artifact_name <> 'pruned' THEN document
               ELSE [entry FOR entry IN json_extract(document, '$.comparison[*]')
                     IF json_extract(entry, '$.model') = json_extract(document, '$.selected_model')][1] END AS record
FROM (SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS document
      FROM @artifact_store_merge)
