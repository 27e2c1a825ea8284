WITH kept AS (
  SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events e
  WHERE event = 'firstLogin' AND EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = e.distinct_id AND CAST(u.created_at AS DATE) = e.event_date)), spine AS (
  SELECT cohort_date, CAST(n AS INTEGER) AS day_n, count(*) AS new_users FROM kept, range(15) r(n)
  WHERE cohort_date + CAST(n AS INTEGER) <= (SELECT max(event_date) FROM app_events) GROUP BY ALL),
orders AS (
  SELECT k.user_id, k.cohort_date, CAST(o.created AS DATE) AS day, coalesce(o.amount, 0) AS amount
  FROM kept k JOIN shop_orders o ON o.buyer = k.user_id WHERE o.paid)
SELECT s.cohort_date, s.day_n, any_value(s.new_users) AS new_users, count(DISTINCT o.user_id) AS payers,
       coalesce(sum(o.amount), 0)::DOUBLE AS revenue, coalesce(sum(o.amount), 0)::DOUBLE / any_value(s.new_users) AS revenue_per_user
FROM spine s LEFT JOIN orders o ON o.cohort_date = s.cohort_date AND o.day BETWEEN s.cohort_date AND s.cohort_date + s.day_n
GROUP BY s.cohort_date, s.day_n
