WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin')
SELECT c.user_id, c.cohort_date, CASE WHEN count(g.order_id) > 0 THEN 1 ELSE 0 END AS general_isgroup,
       CASE WHEN count(*) FILTER (WHERE g.paid IS TRUE AND g.state = 'complete') > 0 THEN 1 ELSE 0 END AS succeed_group
FROM cohorts c LEFT JOIN group_orders g ON g.buyer = c.user_id AND CAST(g.created_at AS DATE) = c.cohort_date
     AND g.group_id IS NOT NULL AND g.group_state IS NOT NULL
GROUP BY c.user_id, c.cohort_date
