SELECT id AS row_id, model_name, leaf_id, score, y_pred FROM @routed_rows WHERE NOT is_prospect
