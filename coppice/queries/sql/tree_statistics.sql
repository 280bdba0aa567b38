SELECT tree_id, max(p.depth) OVER tree AS depth, count(*) FILTER (is_leaf) OVER tree AS leaves,
       count(*) OVER tree AS nodes,
       n_rows AS root_rows, feature_name AS root_feature,
       CASE WHEN category IS NOT NULL THEN 'indicator' WHEN threshold IS NOT NULL THEN 'numeric' END AS root_kind,
       cut AS root_threshold, left_condition, right_condition
FROM @placed_nodes p WHERE NOT is_live
WINDOW tree AS (PARTITION BY tree_id) QUALIFY node_path = 'root'
