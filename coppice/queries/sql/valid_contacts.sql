-- Contacts whose study columns are all filled and legal, each once.
SELECT DISTINCT * FROM contacts
WHERE age BETWEEN 0 AND 120 AND balance IS NOT NULL AND call_day BETWEEN 1 AND 31
  AND duration >= 0 AND campaign >= 1 AND pdays >= -1 AND previous >= 0
  AND job IN ('admin.', 'blue-collar', 'entrepreneur', 'housemaid', 'management', 'retired',
              'self-employed', 'services', 'student', 'technician', 'unemployed', 'unknown')
  AND marital IN ('divorced', 'married', 'single')
  AND education IN ('primary', 'secondary', 'tertiary', 'unknown')
  AND in_default IN ('no', 'yes') AND housing IN ('no', 'yes') AND loan IN ('no', 'yes')
  AND contact IN ('cellular', 'telephone', 'unknown')
  AND call_month IN ('jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec')
  AND poutcome IN ('failure', 'other', 'success', 'unknown')
  AND y IN ('no', 'yes')
