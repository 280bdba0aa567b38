SELECT row_id, min(row_id) OVER twins AS kept_row_id, count(*) OVER twins AS group_size
FROM (SELECT DISTINCT * FROM contacts)
WINDOW twins AS (PARTITION BY age, job, marital, education, in_default, balance, housing, loan, contact,
                              call_day, call_month, duration, campaign, pdays, previous, poutcome, y)
QUALIFY row_id <> kept_row_id
