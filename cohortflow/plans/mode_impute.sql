WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'), s_ch AS (SELECT DISTINCT user_id, log_date, channel FROM user_logs WHERE action = 'CHANNEL_SUBSCRIBE' AND batch_subscribe IS TRUE AND channel IS NOT NULL),
r_ch AS (SELECT DISTINCT user_id, log_date, channel FROM user_logs WHERE action LIKE 'REVIEW_%' AND channel IS NOT NULL),
ov AS (SELECT s.user_id, s.log_date, count(*) AS ns, count(r.channel) AS nsr FROM s_ch s LEFT JOIN r_ch r ON r.user_id = s.user_id AND r.log_date = s.log_date AND r.channel = s.channel GROUP BY s.user_id, s.log_date),
overlap AS (SELECT c.user_id, c.cohort_date, ov.ns AS default_buyer, COALESCE(ov.nsr, 0) AS today_read FROM cohorts c LEFT JOIN ov ON ov.user_id = c.user_id AND ov.log_date = c.cohort_date),
m AS (SELECT default_buyer AS m FROM overlap WHERE default_buyer IS NOT NULL GROUP BY default_buyer
      ORDER BY count(*) DESC, default_buyer ASC LIMIT 1)
SELECT user_id, cohort_date, COALESCE(default_buyer, (SELECT m FROM m)) AS default_buyer, today_read FROM overlap
