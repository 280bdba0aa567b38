-- The study columns in order, with the bounds of the numbers and the levels of the texts.
SELECT * FROM (VALUES
  (1, 'age', 0, 120, NULL),
  (2, 'job', NULL, NULL, ['admin.', 'blue-collar', 'entrepreneur', 'housemaid', 'management', 'retired',
                          'self-employed', 'services', 'student', 'technician', 'unemployed', 'unknown']),
  (3, 'marital', NULL, NULL, ['divorced', 'married', 'single']),
  (4, 'education', NULL, NULL, ['primary', 'secondary', 'tertiary', 'unknown']),
  (5, 'in_default', NULL, NULL, ['no', 'yes']),
  (6, 'balance', NULL, NULL, NULL),
  (7, 'housing', NULL, NULL, ['no', 'yes']),
  (8, 'loan', NULL, NULL, ['no', 'yes']),
  (9, 'contact', NULL, NULL, ['cellular', 'telephone', 'unknown']),
  (10, 'call_day', 1, 31, NULL),
  (11, 'call_month', NULL, NULL, ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec']),
  (12, 'duration', 0, NULL, NULL),
  (13, 'campaign', 1, NULL, NULL),
  (14, 'pdays', -1, NULL, NULL),
  (15, 'previous', 0, NULL, NULL),
  (16, 'poutcome', NULL, NULL, ['failure', 'other', 'success', 'unknown']),
  (17, 'y', NULL, NULL, ['no', 'yes'])
) AS study_columns(place, column_name, low, high, levels)
