WITH kept AS (
  SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events e
  WHERE event = 'firstLogin' AND EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = e.distinct_id AND CAST(u.created_at AS DATE) = e.event_date)), active AS (
  SELECT DISTINCT distinct_id AS u, CAST(date_trunc('week', event_date) AS DATE) AS w FROM app_events WHERE distinct_id IS NOT NULL),
span AS (SELECT min(event_date) AS a, max(event_date) AS b FROM app_events),
weeks AS (
  SELECT CAST(w AS DATE) AS w FROM span, generate_series(date_trunc('week', a) + INTERVAL 7 DAY, date_trunc('week', b), INTERVAL 7 DAY) g(w)),
joined AS (SELECT DISTINCT user_id AS u, CAST(date_trunc('week', cohort_date) AS DATE) AS w FROM kept)
SELECT w AS week_start,
       (SELECT count(*) FROM active x WHERE x.w = k.w) AS active,
       (SELECT count(*) FROM active x WHERE x.w = k.w AND (x.u, x.w - 7) IN (SELECT (u, w) FROM active)) AS stayed,
       (SELECT count(*) FROM active x WHERE x.w = k.w AND (x.u, x.w - 7) NOT IN (SELECT (u, w) FROM active)
          AND (x.u, x.w) IN (SELECT (u, w) FROM joined)) AS new,
       (SELECT count(*) FROM active x WHERE x.w = k.w AND (x.u, x.w - 7) NOT IN (SELECT (u, w) FROM active)
          AND (x.u, x.w) NOT IN (SELECT (u, w) FROM joined)) AS came_back,
       (SELECT count(*) FROM active x WHERE x.w = k.w - 7 AND (x.u, x.w + 7) NOT IN (SELECT (u, w) FROM active)) AS lost,
       w - 7 >= (SELECT a FROM span) AND w + 6 <= (SELECT b FROM span) AS complete
FROM weeks k
