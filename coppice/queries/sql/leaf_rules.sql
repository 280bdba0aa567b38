SELECT node_id AS leaf_id, tree_id, node_path, depth, predicted_class, n_rows, weight AS leaf_weight, purity, rule_text
FROM @placed_nodes WHERE NOT is_live AND is_leaf
