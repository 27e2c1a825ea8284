WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'), kept AS (SELECT c.user_id, c.cohort_date FROM cohorts c WHERE EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = c.user_id AND CAST(u.created_at AS DATE) = c.cohort_date)), labels AS (SELECT c.user_id, c.cohort_date, CASE WHEN a.user_id IS NULL THEN 0 ELSE 1 END AS y, (c.cohort_date + 3) <= (SELECT max(event_date) FROM app_events) AS observed FROM cohorts c LEFT JOIN (SELECT DISTINCT distinct_id AS user_id, event_date AS day FROM app_events) a ON a.user_id = c.user_id AND a.day = c.cohort_date + 3),
f AS (SELECT distinct_id, event_date, event, row_number() OVER (PARTITION BY distinct_id, event_date ORDER BY event_time, receive_time, event) AS rn
      FROM app_events WHERE event <> 'firstLogin'),
r AS (SELECT k.user_id, k.cohort_date, l.y, COALESCE(f.event, 'none') AS first_action
      FROM kept k JOIN labels l USING (user_id, cohort_date)
      LEFT JOIN f ON f.distinct_id = k.user_id AND f.event_date = k.cohort_date AND f.rn = 1
      WHERE l.observed)
SELECT first_action, count(*) AS new_users, count(*) FILTER (WHERE y = 1) AS retained,
       (count(*) FILTER (WHERE y = 1))::DOUBLE / count(*) AS rate
FROM r GROUP BY first_action
