SELECT y, (y = 'yes')::INT AS encoded, count(*) AS n_rows, 100 * n_rows / sum(n_rows) OVER () AS percentage,
       max(n_rows) OVER () / n_rows AS imbalance_ratio, row_number() OVER (ORDER BY n_rows DESC, y) = 1 AS is_majority
FROM @valid_contacts GROUP BY y
