-- The archived and the live nodes with path, rule, cost (weight times impurity) and what their parent held.
WITH RECURSIVE described AS (
  SELECT *, weight_no + weight_yes AS weight, feature IS NULL AS is_leaf,
         CASE WHEN weight_yes > weight_no THEN 'yes' ELSE 'no' END AS predicted_class,
         greatest(weight_no, weight_yes) / weight AS purity,
         feature || coalesce('_' || category, '') AS feature_name,
         CASE WHEN category IS NOT NULL THEN 0.5 ELSE threshold END AS cut,
         feature || coalesce(' is not ''' || category || '''', printf(' <= %.3f', threshold)) AS left_condition,
         feature || coalesce(' is ''' || category || '''', printf(' > %.3f', threshold)) AS right_condition,
         list_sum([CASE WHEN w = 0 THEN 0 WHEN criterion = 'gini' THEN w * (1 - w / (weight_no + weight_yes))
                        ELSE -w * log2(w / (weight_no + weight_yes)) END FOR w IN [weight_no, weight_yes]]) AS cost
  FROM @linked_nodes
), links AS (
  SELECT is_live, node_id AS parent_id, unnest([left_id, right_id]) AS child_id, unnest(['L', 'R']) AS step,
         unnest([left_condition, right_condition]) AS condition, n_rows
  FROM described WHERE NOT is_leaf
), walk AS (
  SELECT is_live, node_id, 'root' AS node_path, []::VARCHAR[] AS conditions, []::BIGINT[] AS ancestor_rows
  FROM described WHERE is_root
  UNION ALL
  SELECT w.is_live, child_id, node_path || step, list_append(conditions, condition), list_append(ancestor_rows, n_rows)
  FROM walk w JOIN links l ON l.is_live = w.is_live AND parent_id = node_id
)
SELECT *, len(conditions)::INT AS depth, coalesce(array_to_string(conditions, ' AND '), '') AS rule_text
FROM described JOIN walk USING (is_live, node_id)
