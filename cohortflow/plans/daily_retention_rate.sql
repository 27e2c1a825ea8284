WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'), kept AS (SELECT c.user_id, c.cohort_date FROM cohorts c WHERE EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = c.user_id AND CAST(u.created_at AS DATE) = c.cohort_date)), labels AS (SELECT c.user_id, c.cohort_date, CASE WHEN a.user_id IS NULL THEN 0 ELSE 1 END AS y, (c.cohort_date + 3) <= (SELECT max(event_date) FROM app_events) AS observed FROM cohorts c LEFT JOIN (SELECT DISTINCT distinct_id AS user_id, event_date AS day FROM app_events) a ON a.user_id = c.user_id AND a.day = c.cohort_date + 3) SELECT k.cohort_date, count(*) AS new_users, count(*) FILTER (WHERE l.y = 1) AS retained, bool_and(l.observed) AS observed, CASE WHEN bool_and(l.observed) THEN (count(*) FILTER (WHERE l.y = 1))::DOUBLE / count(*) END AS rate FROM kept k JOIN labels l USING (user_id, cohort_date) GROUP BY k.cohort_date
