WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin')
SELECT c.user_id, c.cohort_date, e.title, count(*) AS views
FROM cohorts c JOIN app_events e ON e.distinct_id = c.user_id AND e.event_date = c.cohort_date
WHERE e.event = '$AppViewScreen' AND e.screen_name = '活动页' AND e.title IS NOT NULL AND e.title <> '' AND e.title <> '跳转中'
GROUP BY c.user_id, c.cohort_date, e.title
