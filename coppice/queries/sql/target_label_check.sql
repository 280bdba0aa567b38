SELECT branch_id, count(*) FILTER (y = 'no') AS no_rows, count(*) FILTER (y = 'yes') AS yes_rows,
       count(*) FILTER (y IS NULL) AS null_rows, count(*) FILTER (y NOT IN ('no', 'yes')) AS other_rows,
       coalesce(list(DISTINCT y ORDER BY y) FILTER (y NOT IN ('no', 'yes')), []) AS other_labels,
       no_rows > 0 AND yes_rows > 0 AND no_rows + yes_rows = count(*) AS passed
FROM (SELECT DISTINCT * FROM contacts) GROUP BY branch_id
