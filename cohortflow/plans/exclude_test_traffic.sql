WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'),
x AS (SELECT c.user_id, c.cohort_date, CASE WHEN isodow(c.cohort_date) >= 6 THEN 1 ELSE 0 END AS weekend, u.from_channel AS fromchannel,
       CASE WHEN EXISTS (SELECT 1 FROM coin_group_links g WHERE g.user_id = c.user_id AND CAST(g.created_at AS DATE) = c.cohort_date) THEN 1 ELSE 0 END AS coin,
       CASE WHEN EXISTS (SELECT 1 FROM invite_logs i WHERE i.invitee = c.user_id AND CAST(i.created_at AS DATE) = c.cohort_date) THEN 1 ELSE 0 END AS lucky_money
       FROM cohorts c LEFT JOIN app_users u ON u.user_id = c.user_id AND CAST(u.created_at AS DATE) = c.cohort_date)
SELECT * FROM x WHERE fromchannel IS DISTINCT FROM 'develop'
