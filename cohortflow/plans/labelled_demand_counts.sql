WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'),
     active AS (SELECT DISTINCT distinct_id AS user_id, event_date AS day FROM app_events),
     counts AS (
       SELECT distinct_id AS user_id, event_date AS cohort_date,
              count(*) FILTER (event = 'subscribe' AND action_type = '关注') AS sub,
              count(*) FILTER (event = 'subscribe' AND action_type = '取关') AS unsub,
              count(*) FILTER (event = 'payOrder') AS purchase, count(*) FILTER (event = 'share') AS share,
              count(*) FILTER (event = 'favorite') AS favorite, count(*) FILTER (event = 'reviewDetail') AS read
       FROM app_events GROUP BY ALL)
SELECT user_id, cohort_date, sub, unsub, purchase, share, favorite, read,
       CASE WHEN EXISTS (FROM active a WHERE a.user_id = c.user_id AND a.day = c.cohort_date + 3) THEN 1 ELSE 0 END AS y,
       c.cohort_date + 3 <= (SELECT max(event_date) FROM app_events) AS observed
FROM cohorts c JOIN counts USING (user_id, cohort_date)
