WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin')
SELECT c.user_id, c.cohort_date,
       CASE WHEN EXISTS (SELECT 1 FROM shop_orders o WHERE o.buyer = c.user_id AND CAST(o.created AS DATE) = c.cohort_date
                         AND o.first_order IS TRUE AND o.paid IS TRUE) THEN 1 ELSE 0 END AS payorder
FROM cohorts c
