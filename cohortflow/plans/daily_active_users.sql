SELECT event_date AS day, count(DISTINCT distinct_id) AS active_users,
       count(DISTINCT CASE WHEN event = 'firstLogin' THEN distinct_id END) AS new_users
FROM app_events GROUP BY event_date
