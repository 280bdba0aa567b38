-- The two representative rules per predicted class of every archived and live tree.
SELECT *, node_id AS leaf_id,
       row_number() OVER (PARTITION BY tree_id, model_name, predicted_class
                          ORDER BY n_rows DESC, purity DESC, depth, node_path)::INT AS rule_no
FROM (SELECT * FROM @placed_nodes WHERE is_leaf
      QUALIFY depth <= 10 OR min(depth) OVER (PARTITION BY tree_id, model_name, predicted_class) > 10)
QUALIFY rule_no <= 2
