-- The archived and the live nodes. A split that has lost a link or part of its test is a leaf, and a
-- tree's root is, of the nodes that are then nobody's child, the one with most rows.
WITH mended AS (
  SELECT * REPLACE (CASE WHEN is_whole THEN left_id END AS left_id, CASE WHEN is_whole THEN right_id END AS right_id,
                    CASE WHEN is_whole THEN feature END AS feature, CASE WHEN is_whole THEN category END AS category,
                    CASE WHEN is_whole THEN threshold END AS threshold)
  FROM (SELECT *, tree_id IS NULL AS is_live,
               left_id IS NOT NULL AND right_id IS NOT NULL AND feature IS NOT NULL
               AND (category IS NOT NULL OR threshold IS NOT NULL) AS is_whole
        FROM (FROM tree_nodes UNION ALL BY NAME FROM live_nodes))
), children AS (
  SELECT is_live, unnest([left_id, right_id]) AS node_id, true AS is_child FROM mended WHERE is_whole
)
SELECT *, row_number() OVER (PARTITION BY tree_id, model_name
                             ORDER BY is_child NULLS FIRST, n_rows DESC, node_id) = 1 AS is_root
FROM mended LEFT JOIN children USING (is_live, node_id)
