SELECT DISTINCT prospect_id, branch_id, leaf_id, score, y_pred
FROM prospects LEFT JOIN @routed_rows ON is_prospect AND id = prospect_id
