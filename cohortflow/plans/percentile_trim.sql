WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'), kept AS (SELECT c.user_id, c.cohort_date FROM cohorts c WHERE EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = c.user_id AND CAST(u.created_at AS DATE) = c.cohort_date)), base AS (SELECT k.user_id, k.cohort_date,
  (SELECT count(*) FROM checkin_logs ci WHERE ci.user_id = k.user_id AND CAST(ci.checkin_time AS DATE) = k.cohort_date) AS SignIn,
  count(e.event) FILTER (WHERE e.event = 'subscribe' AND e.action_type = '取关') AS unsub,
  count(e.event) FILTER (WHERE e.event = 'subscribe' AND e.action_type = '关注') AS sub,
  count(e.event) FILTER (WHERE e.event = 'payOrder') AS purchase, count(e.event) FILTER (WHERE e.event = 'share') AS share,
  count(e.event) FILTER (WHERE e.event = 'favorite') AS favorite, count(e.event) FILTER (WHERE e.event = 'reviewDetail') AS read
  FROM kept k LEFT JOIN app_events e ON e.distinct_id = k.user_id AND e.event_date = k.cohort_date GROUP BY k.user_id, k.cohort_date),
s1 AS (SELECT * FROM base WHERE SignIn <= (SELECT quantile_cont(SignIn, 0.999) FROM base)),
s2 AS (SELECT * FROM s1 WHERE unsub <= (SELECT quantile_cont(unsub, 0.999) FROM s1)),
s3 AS (SELECT * FROM s2 WHERE sub <= (SELECT quantile_cont(sub, 0.999) FROM s2)),
s4 AS (SELECT * FROM s3 WHERE purchase <= (SELECT quantile_cont(purchase, 0.999) FROM s3)),
s5 AS (SELECT * FROM s4 WHERE share <= (SELECT quantile_cont(share, 0.999) FROM s4)),
s6 AS (SELECT * FROM s5 WHERE favorite <= (SELECT quantile_cont(favorite, 0.999) FROM s5)),
s7 AS (SELECT * FROM s6 WHERE read <= (SELECT quantile_cont(read, 0.99) FROM s6))
SELECT user_id, cohort_date, SignIn, unsub, sub, purchase, share, favorite, read FROM s7
