SELECT tree_id, predicted_class, rule_no, leaf_id, depth, n_rows, purity, rule_text FROM @chosen_rules WHERE NOT is_live
