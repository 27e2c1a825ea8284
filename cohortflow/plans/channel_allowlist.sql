WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'), dev AS (SELECT c.user_id, c.cohort_date, f.os, u.from_channel AS fromchannel FROM cohorts c LEFT JOIN (SELECT distinct_id, event_date, os, row_number() OVER (PARTITION BY distinct_id, event_date ORDER BY event_time, receive_time, os NULLS LAST, city NULLS LAST) AS rn FROM app_events) f ON f.distinct_id = c.user_id AND f.event_date = c.cohort_date AND f.rn = 1 LEFT JOIN app_users u ON u.user_id = c.user_id AND CAST(u.created_at AS DATE) = c.cohort_date),
f AS (SELECT user_id, cohort_date, os, CASE WHEN fromchannel IS NULL AND os = 'iOS' THEN 'missing'
      WHEN fromchannel IS NULL AND os = 'Android' THEN 'normal' ELSE fromchannel END AS ch FROM dev)
SELECT user_id, cohort_date, os, CASE WHEN ch IN ('Oppo', 'Vivo', 'Huawei', 'Tencent', 'Xiaomi', 'xiaomi', 'appstore', 'Appstore', 'normal', 'missing') THEN ch ELSE 'badchannel' END AS fromchannel
FROM f
