WITH settings AS (
  SELECT run_id, artifact_id, document, unnest(map_entries(MAP {
    'criterion': '"gini"', 'splitter': '"best"', 'min_samples_split': '2', 'min_samples_leaf': '1',
    'random_state': '42',
    'min_weight_fraction_leaf': '0', 'min_impurity_decrease': '0', 'ccp_alpha': '0', 'max_depth': 'null',
    'max_features': 'null', 'max_leaf_nodes': 'null', 'class_weight': 'null', 'monotonic_cst': 'null'})) AS frozen
  FROM @current_documents WHERE artifact_name = 'baseline' AND document IS NOT NULL
)
SELECT run_id, frozen.key AS setting_name, artifact_id, CASE WHEN found IS NULL THEN 'missing'
       ELSE 'changed' END AS problem
FROM (SELECT *, json_extract(document, '$.configuration.' || frozen.key)::VARCHAR AS found FROM settings)
WHERE (found = frozen.value OR TRY_CAST(found AS DOUBLE) = TRY_CAST(frozen.value AS DOUBLE)) IS NOT TRUE
