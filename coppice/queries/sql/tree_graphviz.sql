WITH nodes AS (
  SELECT * FROM @placed_nodes WHERE NOT is_live
)
SELECT tree_id, 1 + row_number() OVER (PARTITION BY tree_id ORDER BY node_path) AS line_no,
       printf('  %s [label="%s%s = %.3f\nrows = %d\nweights = [%.3f, %.3f]\nclass = %s", fillcolor=%s];',
              node_path, coalesce(left_condition || '\n', ''), criterion,
              CASE criterion WHEN 'gini' THEN 2 * weight_no * weight_yes / weight ELSE cost END / weight,
              n_rows, weight_no, weight_yes, predicted_class,
              CASE predicted_class WHEN 'no' THEN 'wheat' ELSE 'lightblue' END)
       || CASE WHEN depth = 0 THEN ''
               ELSE printf(' %s -> %s [label=%s];', node_path[:-2], node_path, node_path LIKE '%L') END AS line_text
FROM nodes
UNION ALL
SELECT tree_id, unnest([1, count(*) + 2]), unnest(['digraph { node [shape=box, style=filled];', '}'])
FROM nodes GROUP BY tree_id
