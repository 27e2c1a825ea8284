WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'),
seen AS (SELECT c.user_id, c.cohort_date, e.title, count(*) AS n
  FROM cohorts c JOIN app_events e ON e.distinct_id = c.user_id AND e.event_date = c.cohort_date
  WHERE e.event = '$AppViewScreen' AND e.screen_name = '活动页' AND e.title IS NOT NULL AND e.title <> '' AND e.title <> '跳转中'
  GROUP BY ALL),
titles AS (SELECT title, row_number() OVER (ORDER BY title) - 1 AS page FROM (SELECT DISTINCT title FROM seen))
SELECT c.user_id, c.cohort_date, coalesce(list(page ORDER BY page) FILTER (page IS NOT NULL), []) AS pages,
  coalesce(list(n ORDER BY page) FILTER (page IS NOT NULL), []) AS views
FROM cohorts c LEFT JOIN seen USING (user_id, cohort_date) LEFT JOIN titles USING (title)
GROUP BY c.user_id, c.cohort_date
