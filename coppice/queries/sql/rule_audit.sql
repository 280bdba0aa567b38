SELECT r.model_name, predicted_class, rule_no, r.leaf_id, n_rows, purity, rule_text,
       count(y) AS test_rows, avg((y = predicted_class)::INT) AS test_purity
FROM @chosen_rules r LEFT JOIN @scored_contacts c ON c.leaf_id = r.leaf_id AND side = 'test'
WHERE is_live GROUP BY ALL
