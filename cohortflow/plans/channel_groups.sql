WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'), dev AS (SELECT c.user_id, c.cohort_date, f.os, u.from_channel AS fromchannel FROM cohorts c LEFT JOIN (SELECT distinct_id, event_date, os, row_number() OVER (PARTITION BY distinct_id, event_date ORDER BY event_time, receive_time, os NULLS LAST, city NULLS LAST) AS rn FROM app_events) f ON f.distinct_id = c.user_id AND f.event_date = c.cohort_date AND f.rn = 1 LEFT JOIN app_users u ON u.user_id = c.user_id AND CAST(u.created_at AS DATE) = c.cohort_date),
o AS (SELECT user_id, cohort_date, COALESCE(os, CASE WHEN fromchannel IN ('Oppo', 'Xiaomi', 'Vivo', 'Meizu', 'Huawei', 'Smartisan', 'samsung', 'Sogouzhushou', 'Mk360', 'fenxianghongbao', 'Anzhi', 'Lenovo', 'pintuan', 'Yingyonghui', 'Liantongwo', 'zhihukol1', 'Mumayi') THEN 'Android' ELSE 'iOS' END) AS os, fromchannel FROM dev)
SELECT user_id, cohort_date, os,
       CASE WHEN fromchannel IS NULL AND os = 'iOS' THEN 'iOS_plat'
            WHEN fromchannel IS NULL AND os = 'Android' THEN 'normal'
            WHEN fromchannel IN ('Oppo', 'Vivo', 'Huawei', 'Tencent', 'Xiaomi', 'xiaomi', 'appstore', 'Appstore') THEN 'goodchannel'
            WHEN fromchannel IN ('wenzhangfenxiang', 'yaoqinghongbao', 'fenxianghongbao') THEN 'op_channel'
            WHEN fromchannel IN ('Uc', 'Meizu', 'Smartisan', 'Baidu', 'samsung', 'Sogouzhushou', 'Mk360', 'Anzhi', 'Lenovo', 'pintuan', 'QQkongjian1', 'QQkongjian2', 'QQkongjian3', 'QQkongjian4', 'Yingyonghui', 'Liantongwo', 'zhihukol1', 'Mumayi') THEN 'badchannel'
            ELSE fromchannel END AS fromchannel
FROM o
