SELECT subset_name, count(y) AS n_rows, count(*) FILTER (y = 'no') AS no_rows, count(*) FILTER (y = 'yes') AS yes_rows,
       100 * no_rows / nullif(n_rows, 0) AS no_percent, 100 * yes_rows / nullif(n_rows, 0) AS yes_percent
FROM (VALUES ('full'), ('train'), ('test')) AS subsets(subset_name)
LEFT JOIN @split_contacts ON subset_name IN ('full', side)
GROUP BY subset_name
