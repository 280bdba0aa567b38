-- Percentiles are kept in whole hundredths, so that values on a bin edge are placed exactly.
WITH cells AS (
  SELECT column_name, amount::HUGEINT AS amount FROM @number_cells
), sorted AS (
  SELECT column_name, list(amount ORDER BY amount) AS v, count(*) - 1 AS last, median(amount::DOUBLE) AS median_value
  FROM cells GROUP BY column_name
), clips AS (
  SELECT column_name, median_value,
         [v[p * last // 100 + 1] * (100 - p * last % 100) + coalesce(v[p * last // 100 + 2], 0) * (p * last % 100)
          FOR p IN [1, 99]] AS clip,
         CASE WHEN clip[1] = clip[2] THEN 50 ELSE 0 END AS pad, clip[1] - pad AS lo, clip[2] + pad AS hi
  FROM sorted
), bins AS (
  SELECT *, 35 * lo + bin_no * (hi - lo) AS first, 35 * lo + (bin_no + 1) * (hi - lo) AS beyond
  FROM (SELECT *, unnest(range(35))::INT AS bin_no FROM clips)
)
SELECT column_name, bin_no, first / 3500 AS lower_edge, beyond / 3500 AS upper_edge,
       count(*) FILTER (35 * least(greatest(100 * amount, clip[1]), clip[2])
                        BETWEEN first AND beyond - (bin_no < 34)::INT) AS n_rows,
       median_value
FROM bins JOIN cells USING (column_name) GROUP BY column_name, bin_no, first, beyond, median_value
