SELECT distinct_id, event_date, event_time, receive_time, event, action_type, os, city, screen_name, title
FROM (SELECT *, row_number() OVER (PARTITION BY distinct_id, event_date
        ORDER BY event_time, receive_time, event NULLS FIRST, action_type NULLS FIRST, os NULLS FIRST,
                 city NULLS FIRST, screen_name NULLS FIRST, title NULLS FIRST) AS rn
      FROM app_events) WHERE rn = 1
