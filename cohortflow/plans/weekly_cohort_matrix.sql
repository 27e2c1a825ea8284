WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'), kept AS (SELECT c.user_id, c.cohort_date FROM cohorts c WHERE EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = c.user_id AND CAST(u.created_at AS DATE) = c.cohort_date)),
m AS (SELECT DISTINCT user_id, CAST(date_trunc('week', cohort_date) AS DATE) AS cohort_week FROM kept),
wk AS (SELECT DISTINCT distinct_id AS user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM app_events),
t AS (SELECT m.user_id, m.cohort_week, n.week_n FROM m CROSS JOIN (SELECT range AS week_n FROM range(0, 7)) n
      WHERE m.cohort_week + CAST(7 * n.week_n AS INTEGER) <= (SELECT max(event_date) FROM app_events))
SELECT t.cohort_week, CAST(t.week_n AS INTEGER) AS week_n, count(*) AS cohort_users, count(w.user_id) AS active,
       count(w.user_id)::DOUBLE / count(*) AS rate
FROM t LEFT JOIN wk w ON w.user_id = t.user_id AND w.week = t.cohort_week + CAST(7 * t.week_n AS INTEGER)
GROUP BY t.cohort_week, t.week_n
