WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin')
SELECT c.user_id, c.cohort_date,
       CASE WHEN EXISTS (SELECT 1 FROM points_logs p WHERE p.user_id = c.user_id AND p.task = 'completeUserInfo'
                         AND CAST(p.created_at AS DATE) = c.cohort_date) THEN 1 ELSE 0 END AS completed_info,
       (SELECT count(*) FROM checkin_logs k WHERE k.user_id = c.user_id
          AND CAST(k.checkin_time AS DATE) = c.cohort_date) AS SignIn
FROM cohorts c
