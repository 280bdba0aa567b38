WITH sizes AS (
  SELECT held::INT AS fold, count(*) FILTER (y = 'no') AS no_rows, count(*) FILTER (y = 'yes') AS yes_rows
  FROM range(5) AS folds(held) LEFT JOIN @split_contacts c ON c.fold <> held GROUP BY held
)
SELECT fold, candidate_order,
       CASE candidate_order WHEN 0 THEN 'None' WHEN 1 THEN 'balanced' ELSE 'no=1, yes=' || weight END AS weight_label,
       no_rows, yes_rows,
       CASE candidate_order WHEN 1 THEN (no_rows + yes_rows) / nullif(2 * no_rows, 0) ELSE 1 END AS no_weight,
       CASE candidate_order WHEN 1 THEN (no_rows + yes_rows) / nullif(2 * yes_rows, 0)
         ELSE weight::DOUBLE END AS yes_weight
FROM (SELECT *, unnest(range(7))::INT AS candidate_order,
       unnest(['1', NULL, '1.5', '2', '3', '4', '5']) AS weight FROM sizes)
