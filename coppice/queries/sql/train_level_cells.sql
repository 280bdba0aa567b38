-- One row per train row and category.
UNPIVOT (SELECT * FROM @split_contacts WHERE side = 'train')
ON job, marital, education, in_default, housing, loan, contact, call_month, poutcome
       INTO NAME column_name VALUE category
