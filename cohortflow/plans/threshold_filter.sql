WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'),
d AS (SELECT c.user_id, c.cohort_date, count(*) FILTER (WHERE e.event = 'subscribe' AND e.action_type = '关注') AS sub, count(*) FILTER (WHERE e.event = 'subscribe' AND e.action_type = '取关') AS unsub, count(*) FILTER (WHERE e.event = 'payOrder') AS purchase, count(*) FILTER (WHERE e.event = 'share') AS share, count(*) FILTER (WHERE e.event = 'favorite') AS favorite, count(*) FILTER (WHERE e.event = 'reviewDetail') AS read FROM cohorts c LEFT JOIN app_events e ON e.distinct_id = c.user_id AND e.event_date = c.cohort_date GROUP BY c.user_id, c.cohort_date)
SELECT * FROM d WHERE purchase <= 12
