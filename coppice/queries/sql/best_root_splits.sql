WITH weighted AS (
  SELECT *, left_rows + right_rows AS n, left_yes + right_yes AS yes,
         CASE WHEN weight_order = 1 THEN n / (2 * greatest(n - yes, 1)) ELSE 1 END AS w0,
         CASE WHEN weight_order = 1 THEN n / (2 * greatest(yes, 1))
           ELSE [1, 1, 1.5, 2, 3, 4, 5][weight_order + 1] END AS w1,
         (left_rows - left_yes) * w0 AS a, left_yes * w1 AS b, (right_rows - right_yes) * w0 AS c, right_yes * w1 AS d
  FROM (SELECT *, unnest(range(7))::INT AS weight_order FROM @root_split_candidates)
), scored AS (
  SELECT *, list_sum([CASE WHEN p[1] = 0 THEN 0 WHEN criterion = 'gini' THEN p[1] * (1 - p[1] / p[2])
                           ELSE -p[1] * log2(p[1] / p[2]) END
                      FOR p IN [[a, a + b], [b, a + b], [c, c + d], [d, c + d]]]) / (a + b + c + d) AS impurity_after
  FROM (SELECT *, unnest(['gini', 'entropy']) AS criterion FROM weighted)
), tied AS (
  SELECT * FROM (SELECT *, unnest([1, 2, 5, 10, 20, 50]) AS min_samples_leaf FROM scored)
  WHERE least(left_rows, right_rows) >= min_samples_leaf
  QUALIFY impurity_after <= min(impurity_after) OVER (PARTITION BY criterion, min_samples_leaf, weight_order) + 1e-12
)
SELECT criterion, min_samples_leaf, weight_order, feature_name, threshold, left_rows, right_rows, impurity_after
FROM tied JOIN @onehot_vocabulary USING (feature_name)
QUALIFY row_number() OVER (PARTITION BY criterion, min_samples_leaf, weight_order ORDER BY feature_index, threshold) = 1
