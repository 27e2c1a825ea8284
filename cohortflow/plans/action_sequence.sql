WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'), tokens AS (SELECT c.user_id, c.cohort_date, e.event_time, e.receive_time, COALESCE(e.action_type, CASE WHEN e.event = 'favorite' THEN 'favorite' END, e.screen_name) AS token FROM cohorts c JOIN app_events e ON e.distinct_id = c.user_id AND e.event_date = c.cohort_date WHERE e.event IN ('$AppViewScreen', 'reviewClick', 'reviewDetail', 'subscribe', 'favorite') AND e.screen_name IN ('首页', '文章详情页', '买手主页', '优质买手列表页', '最新买手列表页', '买手分类列表页', '发现买手')), seq AS (SELECT user_id, cohort_date, list(token ORDER BY event_time, receive_time, token) AS actions FROM tokens GROUP BY user_id, cohort_date) SELECT user_id, cohort_date, actions FROM seq
