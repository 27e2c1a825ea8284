WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'),
f AS (SELECT distinct_id, event_date, city, row_number() OVER (PARTITION BY distinct_id, event_date ORDER BY event_time, receive_time, os NULLS LAST, city NULLS LAST) AS rn FROM app_events)
SELECT c.user_id, c.cohort_date,
       CASE WHEN f.city IN ('北京', '上海', '广州', '天津', '深圳', '重庆', '西安', '南京', '武汉', '成都', '沈阳', '大连', '杭州', '宁波', '青岛', '济南', '厦门', '福州', '长沙') THEN 'first' WHEN f.city IN ('哈尔滨', '长春', '大庆', '宁波', '苏州', '昆明', '合肥', '郑州', '佛山', '南昌', '贵阳', '南宁', '石家庄', '太原', '温州', '烟台', '珠海', '常州', '南通', '扬州', '徐州', '东莞', '威海', '淮安', '呼和浩特', '镇江', '潍坊', '中山', '临沂', '咸阳', '包头', '嘉兴', '惠州', '泉州', '秦皇岛', '洛阳') THEN 'second' ELSE 'others' END AS city
FROM cohorts c LEFT JOIN f ON f.distinct_id = c.user_id AND f.event_date = c.cohort_date AND f.rn = 1
