-- Every leaf passes half of its position up to its parent, which passes half of that on, and so forth.
WITH RECURSIVE nodes AS (
  SELECT * FROM @placed_nodes WHERE NOT is_live
), shares AS (
  SELECT tree_id, node_path, (row_number() OVER (PARTITION BY tree_id ORDER BY node_path) - 1)::DOUBLE AS share
  FROM nodes WHERE is_leaf
  UNION ALL
  SELECT tree_id, node_path[:-2], share / 2 FROM shares WHERE node_path <> 'root'
)
SELECT tree_id, node_path, depth, sum(share) AS x, n_rows, weight_yes / weight AS score
FROM nodes JOIN shares USING (tree_id, node_path) GROUP BY ALL
