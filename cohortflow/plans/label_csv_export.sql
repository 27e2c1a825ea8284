WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'), labels AS (SELECT c.user_id, c.cohort_date, CASE WHEN a.user_id IS NULL THEN 0 ELSE 1 END AS y, (c.cohort_date + 3) <= (SELECT max(event_date) FROM app_events) AS observed FROM cohorts c LEFT JOIN (SELECT DISTINCT distinct_id AS user_id, event_date AS day FROM app_events) a ON a.user_id = c.user_id AND a.day = c.cohort_date + 3) SELECT user_id, cohort_date, y, observed FROM labels
