WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin')
SELECT c.user_id, c.cohort_date, g.order_id, g.paid, g.state
FROM cohorts c LEFT JOIN group_orders g ON g.buyer = c.user_id AND CAST(g.created_at AS DATE) = c.cohort_date
     AND g.group_id IS NOT NULL AND g.group_state IS NOT NULL
