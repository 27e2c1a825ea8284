SELECT distinct_id, count(*) AS rows, count(*)::DOUBLE / (SELECT count(*) FROM app_events) AS share,
       count(DISTINCT event_date) AS active_days,
       count(DISTINCT CASE WHEN event = 'firstLogin' THEN event_date END) AS login_days
FROM app_events GROUP BY distinct_id
HAVING count(*)::DOUBLE / (SELECT count(*) FROM app_events) >= 0.01
