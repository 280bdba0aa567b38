SELECT called_at::DATE AS call_date, count(*) AS n_rows, count(*) FILTER (y = 'yes') AS yes_rows,
       100 * yes_rows / n_rows AS yes_percent,
       sum(len([cell FOR cell IN [job, marital, education, in_default, housing, loan, contact, call_month, poutcome]
                IF cell = 'unknown']))::BIGINT AS unknown_values,
       min(duration) AS min_duration, avg(duration) AS mean_duration, max(duration) AS max_duration
FROM @valid_contacts WHERE called_at IS NOT NULL GROUP BY call_date
