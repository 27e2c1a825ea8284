WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'),
act AS (SELECT DISTINCT distinct_id AS user_id, event_date AS day FROM app_events),
t AS (SELECT c.user_id, c.cohort_date, n.day_n FROM cohorts c CROSS JOIN (SELECT range AS day_n FROM range(1, 15)) n
      WHERE c.cohort_date + CAST(n.day_n AS INTEGER) <= (SELECT max(event_date) FROM app_events))
SELECT t.cohort_date, CAST(t.day_n AS INTEGER) AS day_n, count(*) AS cohort_users, count(a.user_id) AS retained,
       count(a.user_id)::DOUBLE / count(*) AS rate
FROM t LEFT JOIN act a ON a.user_id = t.user_id AND a.day = t.cohort_date + CAST(t.day_n AS INTEGER)
GROUP BY t.cohort_date, t.day_n
