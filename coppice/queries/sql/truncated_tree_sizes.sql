WITH cut AS (
  SELECT *, [5, 7, 10, 15, 20, NULL][candidate_order // 6 + 1] AS max_depth,
         [2, 5, 10, 20, 50, 100][candidate_order % 6 + 1] AS min_samples_split,
         is_leaf OR depth IS NOT DISTINCT FROM max_depth OR n_rows < min_samples_split AS ends
  FROM (SELECT *, unnest(range(36))::INT AS candidate_order FROM @placed_nodes WHERE NOT is_live)
)
SELECT tree_id, candidate_order, max_depth, min_samples_split, max(depth) AS depth, count(*) FILTER (ends) AS leaves,
       count(*) AS nodes, sum(purity * weight) FILTER (ends) / max(weight) AS fit_accuracy
FROM cut
WHERE (max_depth IS NULL OR depth <= max_depth) AND (depth = 0 OR list_min(ancestor_rows) >= min_samples_split)
GROUP BY tree_id, candidate_order, max_depth, min_samples_split
