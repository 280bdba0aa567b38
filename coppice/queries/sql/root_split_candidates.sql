WITH per_value AS (
  SELECT column_name, amount, count(*) AS n, count(*) FILTER (y = 'yes') AS yes
  FROM @number_cells WHERE side = 'train' GROUP BY ALL
), per_level AS (
  SELECT column_name, category, count(*) AS n, count(*) FILTER (y = 'yes') AS yes FROM @train_level_cells GROUP BY ALL
), splits AS (
  SELECT column_name AS feature_name, (amount::HUGEINT + lead(amount) OVER up) / 2 AS threshold,
         sum(n) OVER up AS left_rows, sum(yes) OVER up AS left_yes,
         sum(n) OVER whole AS n_rows, sum(yes) OVER whole AS yes_rows
  FROM per_value WINDOW up AS (PARTITION BY column_name ORDER BY amount), whole AS (PARTITION BY column_name)
  UNION ALL
  SELECT column_name || '_' || category, 0.5, sum(n) OVER own - n, sum(yes) OVER own - yes,
         sum(n) OVER own, sum(yes) OVER own
  FROM per_level WINDOW own AS (PARTITION BY column_name)
), sides AS (
  SELECT *, n_rows - left_rows AS right_rows, yes_rows - left_yes AS right_yes,
         [[left_yes, left_rows], [left_rows - left_yes, left_rows],
          [right_yes, right_rows], [right_rows - right_yes, right_rows]] AS parts
  FROM splits WHERE left_rows BETWEEN 1 AND n_rows - 1
)
SELECT feature_name, threshold, left_rows::BIGINT AS left_rows, left_yes::BIGINT AS left_yes,
       right_rows::BIGINT AS right_rows, right_yes::BIGINT AS right_yes,
       list_sum([p[1] * (1 - p[1] / p[2]) FOR p IN parts]) / n_rows AS gini_after,
       list_sum([-p[1] * log2(p[1] / p[2]) FOR p IN [q FOR q IN parts IF q[1] > 0]]) / n_rows AS entropy_after
FROM sides
