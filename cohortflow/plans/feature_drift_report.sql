WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'), kept AS (SELECT c.user_id, c.cohort_date FROM cohorts c WHERE EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = c.user_id AND CAST(u.created_at AS DATE) = c.cohort_date)), first_ev AS (SELECT distinct_id AS user_id, event_date AS cohort_date, os, city, row_number() OVER (PARTITION BY distinct_id, event_date ORDER BY event_time, receive_time, os NULLS LAST, city NULLS LAST) AS rn FROM app_events),
demand AS (SELECT c.user_id, c.cohort_date, count(*) FILTER (WHERE e.event = 'subscribe' AND e.action_type = '关注') AS sub, count(*) FILTER (WHERE e.event = 'subscribe' AND e.action_type = '取关') AS unsub, count(*) FILTER (WHERE e.event = 'payOrder') AS purchase, count(*) FILTER (WHERE e.event = 'share') AS share, count(*) FILTER (WHERE e.event = 'favorite') AS favorite, count(*) FILTER (WHERE e.event = 'reviewDetail') AS read FROM kept c LEFT JOIN app_events e ON e.distinct_id = c.user_id AND e.event_date = c.cohort_date GROUP BY c.user_id, c.cohort_date),
s_ch AS (SELECT DISTINCT user_id, log_date, channel FROM user_logs WHERE action = 'CHANNEL_SUBSCRIBE' AND batch_subscribe IS TRUE AND channel IS NOT NULL),
r_ch AS (SELECT DISTINCT user_id, log_date, channel FROM user_logs WHERE action LIKE 'REVIEW_%' AND channel IS NOT NULL),
ov AS (SELECT s.user_id, s.log_date, count(*) AS ns, count(r.channel) AS nsr FROM s_ch s LEFT JOIN r_ch r ON r.user_id = s.user_id AND r.log_date = s.log_date AND r.channel = s.channel GROUP BY s.user_id, s.log_date),
feat AS (SELECT k.user_id, k.cohort_date, f.os, f.city, u.gender,
  CASE u.status WHEN '6627a1f30b9e4c51d2a7e810' THEN 'student' WHEN '6627a20c0b9e4c51d2a7e811' THEN 'worker' WHEN '6627a2190b9e4c51d2a7e812' THEN 'other' ELSE u.status END AS status,
  u.from_channel AS fromchannel, d.sub, d.unsub, d.purchase, d.share, d.favorite, d.read,
  CASE WHEN EXISTS (SELECT 1 FROM points_logs p WHERE p.user_id = k.user_id AND p.task = 'completeUserInfo' AND CAST(p.created_at AS DATE) = k.cohort_date) THEN 1 ELSE 0 END AS completed_info,
  (SELECT count(*) FROM checkin_logs ci WHERE ci.user_id = k.user_id AND CAST(ci.checkin_time AS DATE) = k.cohort_date) AS SignIn,
  ov.ns AS default_buyer, COALESCE(ov.nsr, 0) AS today_read
  FROM kept k LEFT JOIN first_ev f ON f.user_id = k.user_id AND f.cohort_date = k.cohort_date AND f.rn = 1
  LEFT JOIN app_users u ON u.user_id = k.user_id AND CAST(u.created_at AS DATE) = k.cohort_date
  LEFT JOIN demand d ON d.user_id = k.user_id AND d.cohort_date = k.cohort_date
  LEFT JOIN ov ON ov.user_id = k.user_id AND ov.log_date = k.cohort_date), filled AS (SELECT user_id, cohort_date, COALESCE(sub, 0) AS sub, COALESCE(unsub, 0) AS unsub, COALESCE(purchase, 0) AS purchase, COALESCE(share, 0) AS share, COALESCE(favorite, 0) AS favorite, COALESCE(read, 0) AS read, COALESCE(SignIn, 0) AS SignIn FROM feat),
recent_days AS (SELECT DISTINCT cohort_date FROM kept ORDER BY cohort_date DESC LIMIT 7),
w AS (SELECT f.*, CASE WHEN f.cohort_date IN (SELECT cohort_date FROM recent_days) THEN 'recent' ELSE 'base' END AS win FROM filled f),
long AS (SELECT win, feature, CAST(v AS BIGINT) AS v FROM (UNPIVOT w ON SignIn, sub, unsub, purchase, share, favorite, read INTO NAME feature VALUE v)),
totals AS (SELECT feature, count(*) FILTER (WHERE win = 'base') AS n_base, count(*) FILTER (WHERE win = 'recent') AS n_recent,
                  avg(v) FILTER (WHERE win = 'base')::DOUBLE AS mean_base, avg(v) FILTER (WHERE win = 'recent')::DOUBLE AS mean_recent FROM long GROUP BY feature),
bins AS (SELECT t.feature, b.bin FROM totals t CROSS JOIN (VALUES (0), (1), (2), (3)) b(bin)),
per_bin AS (SELECT feature, least(v, 3) AS bin, count(*) FILTER (WHERE win = 'base') AS nb, count(*) FILTER (WHERE win = 'recent') AS nr FROM long GROUP BY feature, least(v, 3)),
s AS (SELECT b.feature, greatest(COALESCE(COALESCE(p.nb, 0)::DOUBLE / NULLIF(t.n_base, 0), 0), 1e-4) AS pb,
             greatest(COALESCE(COALESCE(p.nr, 0)::DOUBLE / NULLIF(t.n_recent, 0), 0), 1e-4) AS pr
      FROM bins b JOIN totals t USING (feature) LEFT JOIN per_bin p ON p.feature = b.feature AND p.bin = b.bin)
SELECT t.feature, t.n_base, t.n_recent, t.mean_base, t.mean_recent, sum((s.pr - s.pb) * ln(s.pr / s.pb)) AS psi
FROM s JOIN totals t USING (feature)
GROUP BY t.feature, t.n_base, t.n_recent, t.mean_base, t.mean_recent
