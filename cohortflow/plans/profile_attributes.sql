WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'), kept AS (SELECT c.user_id, c.cohort_date FROM cohorts c WHERE EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = c.user_id AND CAST(u.created_at AS DATE) = c.cohort_date))
SELECT k.user_id, k.cohort_date, u.gender,
       CASE u.status WHEN '6627a1f30b9e4c51d2a7e810' THEN 'student' WHEN '6627a20c0b9e4c51d2a7e811' THEN 'worker'
                     WHEN '6627a2190b9e4c51d2a7e812' THEN 'other' ELSE u.status END AS status
FROM kept k LEFT JOIN app_users u ON u.user_id = k.user_id AND CAST(u.created_at AS DATE) = k.cohort_date
