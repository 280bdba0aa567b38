-- One row per valid contact and number.
UNPIVOT @split_contacts ON age, balance, call_day, duration, campaign, pdays, previous
       INTO NAME column_name VALUE amount
