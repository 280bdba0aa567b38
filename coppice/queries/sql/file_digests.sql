SELECT file_id, n_lines, strlen(content) AS n_bytes, sha256(content) AS sha256,
       min(file_id) OVER (PARTITION BY content) AS first_file_id
FROM (SELECT file_id, count(*) AS n_lines, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
      FROM contact_lines GROUP BY file_id)
