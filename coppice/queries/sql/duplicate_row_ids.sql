SELECT row_id, min(branch_id) AS branch_id, count(*) AS copies, count(*) - 1 AS extra_rows
FROM contacts GROUP BY row_id HAVING count(*) > 1
