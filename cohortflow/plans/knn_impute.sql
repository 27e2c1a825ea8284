WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'), kept AS (SELECT c.user_id, c.cohort_date FROM cohorts c WHERE EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = c.user_id AND CAST(u.created_at AS DATE) = c.cohort_date)), base AS (SELECT k.user_id, k.cohort_date,
  (SELECT count(*) FROM checkin_logs ci WHERE ci.user_id = k.user_id AND CAST(ci.checkin_time AS DATE) = k.cohort_date) AS SignIn,
  count(e.event) FILTER (WHERE e.event = 'subscribe' AND e.action_type = '取关') AS unsub,
  count(e.event) FILTER (WHERE e.event = 'subscribe' AND e.action_type = '关注') AS sub,
  count(e.event) FILTER (WHERE e.event = 'payOrder') AS purchase, count(e.event) FILTER (WHERE e.event = 'share') AS share,
  count(e.event) FILTER (WHERE e.event = 'favorite') AS favorite, count(e.event) FILTER (WHERE e.event = 'reviewDetail') AS read
  FROM kept k LEFT JOIN app_events e ON e.distinct_id = k.user_id AND e.event_date = k.cohort_date GROUP BY k.user_id, k.cohort_date),
rows AS (SELECT b.*, u.gender FROM base b LEFT JOIN app_users u ON u.user_id = b.user_id AND CAST(u.created_at AS DATE) = b.cohort_date),
donors AS (SELECT * FROM rows WHERE gender IN ('male', 'female')),
targets AS (SELECT * FROM rows WHERE gender IS NULL OR gender = 'unknown'),
pairs AS (SELECT t.user_id, t.cohort_date, d.gender AS g,
                 row_number() OVER (PARTITION BY t.user_id, t.cohort_date
                   ORDER BY (t.SignIn - d.SignIn)^2 + (t.sub - d.sub)^2 + (t.unsub - d.unsub)^2 + (t.purchase - d.purchase)^2
                            + (t.share - d.share)^2 + (t.favorite - d.favorite)^2 + (t.read - d.read)^2,
                            d.user_id, d.cohort_date) AS rn
          FROM targets t CROSS JOIN donors d),
votes AS (SELECT user_id, cohort_date, g, count(*) AS n FROM pairs WHERE rn <= 5 GROUP BY user_id, cohort_date, g),
win AS (SELECT user_id, cohort_date, g, row_number() OVER (PARTITION BY user_id, cohort_date ORDER BY n DESC, g ASC) AS r FROM votes)
SELECT r.user_id, r.cohort_date, CASE WHEN r.gender IS NULL OR r.gender = 'unknown' THEN w.g ELSE r.gender END AS gender
FROM rows r LEFT JOIN win w ON w.user_id = r.user_id AND w.cohort_date = r.cohort_date AND w.r = 1
