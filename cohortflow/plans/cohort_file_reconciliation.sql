WITH filed AS (
SELECT DISTINCT regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS user_id,
       CAST(try_strptime(regexp_extract(file_name, '^userid_(\d{4}-\d{2}-\d{2})$', 1), '%Y-%m-%d') AS DATE) AS cohort_date
FROM cohort_id_lines
WHERE regexp_matches(file_name, '^userid_\d{4}-\d{2}-\d{2}$')
  AND try_strptime(regexp_extract(file_name, '^userid_(\d{4}-\d{2}-\d{2})$', 1), '%Y-%m-%d') IS NOT NULL
  AND regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') <> ''),
logged AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'),
files AS (
  SELECT DISTINCT CAST(try_strptime(regexp_extract(file_name, '^userid_(\d{4}-\d{2}-\d{2})$', 1), '%Y-%m-%d') AS DATE) AS day FROM cohort_id_lines),
days AS (SELECT cohort_date AS day FROM logged UNION SELECT day FROM files WHERE day IS NOT NULL)
SELECT *, (log_ids - missing) / nullif(log_ids, 0) AS coverage FROM (
SELECT day AS cohort_date, day IN (SELECT day FROM files WHERE day IS NOT NULL) AS has_file,
       (SELECT count(*) FROM filed WHERE cohort_date = day) AS file_ids,
       (SELECT count(*) FROM logged WHERE cohort_date = day) AS log_ids,
       (SELECT count(*) FROM (SELECT * FROM logged EXCEPT SELECT user_id, cohort_date FROM filed) WHERE cohort_date = day) AS missing,
       (SELECT count(*) FROM (SELECT user_id, cohort_date FROM filed EXCEPT SELECT * FROM logged) WHERE cohort_date = day) AS unexpected
FROM days)
