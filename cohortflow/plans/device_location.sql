WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'),
f AS (SELECT distinct_id AS user_id, event_date AS cohort_date, os, city,
             row_number() OVER (PARTITION BY distinct_id, event_date
                                ORDER BY event_time, receive_time, os NULLS LAST, city NULLS LAST) AS rn
      FROM app_events)
SELECT c.user_id, c.cohort_date, f.os, f.city
FROM cohorts c LEFT JOIN f ON f.user_id = c.user_id AND f.cohort_date = c.cohort_date AND f.rn = 1
