WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin') SELECT e.* FROM app_events e JOIN cohorts c ON e.distinct_id = c.user_id AND e.event_date = c.cohort_date
