WITH judged AS (
  SELECT file_id, line_no,
         CASE WHEN NOT has_header THEN 'bad_header' WHEN fields IS NULL OR is_faulty THEN 'rejected' END AS refusal,
         {age: TRY_CAST(fields[1] AS BIGINT), job: fields[2], marital: fields[3], education: fields[4],
          in_default: fields[5], balance: TRY_CAST(fields[6] AS BIGINT), housing: fields[7], loan: fields[8],
          contact: fields[9], call_day: TRY_CAST(fields[10] AS BIGINT), call_month: fields[11],
          duration: TRY_CAST(fields[12] AS BIGINT), campaign: TRY_CAST(fields[13] AS BIGINT),
          pdays: TRY_CAST(fields[14] AS BIGINT), previous: TRY_CAST(fields[15] AS BIGINT),
          poutcome: fields[16], y: fields[17]} AS typed
  FROM @file_lines
  LEFT JOIN (SELECT DISTINCT file_id, line_no, true AS is_faulty FROM @field_faults) USING (file_id, line_no)
  WHERE is_data
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY refusal, typed ORDER BY file_id, line_no) AS sighting FROM judged
)
SELECT file_id, line_no, coalesce(refusal, CASE WHEN sighting = 1 THEN 'accepted' ELSE 'duplicate' END) AS status,
       unnest(CASE WHEN refusal IS NULL AND sighting = 1 THEN typed END)
FROM numbered
