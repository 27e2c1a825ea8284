WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'),
s AS (SELECT DISTINCT user_id, log_date, channel FROM user_logs
      WHERE action = 'CHANNEL_SUBSCRIBE' AND batch_subscribe IS TRUE AND channel IS NOT NULL),
r AS (SELECT DISTINCT user_id, log_date, channel FROM user_logs WHERE action LIKE 'REVIEW_%' AND channel IS NOT NULL),
n AS (SELECT s.user_id, s.log_date, count(*) AS ns, count(r.channel) AS nsr
      FROM s LEFT JOIN r ON r.user_id = s.user_id AND r.log_date = s.log_date AND r.channel = s.channel
      GROUP BY s.user_id, s.log_date)
SELECT c.user_id, c.cohort_date, n.ns AS default_buyer, COALESCE(n.nsr, 0) AS today_read
FROM cohorts c LEFT JOIN n ON n.user_id = c.user_id AND n.log_date = c.cohort_date
