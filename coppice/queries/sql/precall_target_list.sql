SELECT prospect_id, branch_id, row_number() OVER (PARTITION BY branch_id ORDER BY score DESC,
       prospect_id) AS call_order,
       leaf_id, score, rule_text
FROM @stream_score_prospects JOIN @placed_nodes ON is_live AND node_id = leaf_id WHERE y_pred = 1
