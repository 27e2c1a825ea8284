WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'), tokens AS (SELECT c.user_id, c.cohort_date, e.event_time, e.receive_time, COALESCE(e.action_type, CASE WHEN e.event = 'favorite' THEN 'favorite' END, e.screen_name) AS token FROM cohorts c JOIN app_events e ON e.distinct_id = c.user_id AND e.event_date = c.cohort_date WHERE e.event IN ('$AppViewScreen', 'reviewClick', 'reviewDetail', 'subscribe', 'favorite') AND e.screen_name IN ('首页', '文章详情页', '买手主页', '优质买手列表页', '最新买手列表页', '买手分类列表页', '发现买手')), seq AS (SELECT user_id, cohort_date, list(token ORDER BY event_time, receive_time, token) AS actions FROM tokens GROUP BY user_id, cohort_date), pc AS (SELECT c.user_id, c.cohort_date, s.txt FROM cohorts c LEFT JOIN (SELECT user_id, cohort_date, array_to_string(list_transform(actions, lambda x: '<' || x || '>'), '') AS txt FROM seq) s ON s.user_id = c.user_id AND s.cohort_date = c.cohort_date),
counts AS (SELECT user_id, cohort_date,
  CAST((length(txt) - length(replace(txt, '<首页><文章详情页>', ''))) // length('<首页><文章详情页>') AS BIGINT) AS path1,
  CAST((length(txt) - length(replace(txt, '<首页><文章详情页><买手主页>', ''))) // length('<首页><文章详情页><买手主页>') AS BIGINT) AS path2,
  CAST((length(txt) - length(replace(txt, '<优质买手列表页><买手主页><关注>', ''))) // length('<优质买手列表页><买手主页><关注>') AS BIGINT) AS path3,
  CAST((length(txt) - length(replace(txt, '<最新买手列表页><买手主页><关注>', ''))) // length('<最新买手列表页><买手主页><关注>') AS BIGINT) AS path4,
  CAST((length(txt) - length(replace(txt, '<买手分类列表页><买手主页><关注>', ''))) // length('<买手分类列表页><买手主页><关注>') AS BIGINT) AS path5,
  CAST((length(txt) - length(replace(txt, '<发现买手><买手主页><关注>', ''))) // length('<发现买手><买手主页><关注>') AS BIGINT) AS path6
  FROM pc),
z AS (SELECT COALESCE(path1, 0) AS path1, COALESCE(path2, 0) AS path2, COALESCE(path3, 0) AS path3,
             COALESCE(path4, 0) AS path4, COALESCE(path5, 0) AS path5, COALESCE(path6, 0) AS path6 FROM counts),
u AS (UNPIVOT z ON path1, path2, path3, path4, path5, path6 INTO NAME column_name VALUE v)
SELECT column_name, CAST(min(v) AS BIGINT) AS min_value, CAST(max(v) AS BIGINT) AS max_value, min(v) = max(v) AS dropped
FROM u GROUP BY column_name
