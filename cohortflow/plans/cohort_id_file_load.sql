SELECT DISTINCT regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS user_id,
       CAST(try_strptime(regexp_extract(file_name, '^userid_(\d{4}-\d{2}-\d{2})$', 1), '%Y-%m-%d') AS DATE) AS cohort_date
FROM cohort_id_lines
WHERE regexp_matches(file_name, '^userid_\d{4}-\d{2}-\d{2}$')
  AND try_strptime(regexp_extract(file_name, '^userid_(\d{4}-\d{2}-\d{2})$', 1), '%Y-%m-%d') IS NOT NULL
  AND regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') <> ''
