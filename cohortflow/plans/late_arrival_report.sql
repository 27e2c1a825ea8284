WITH d AS (SELECT *, (epoch_us(receive_time) - epoch_us(event_time)) / 1e6 AS delay,
                  lag(receive_time) OVER w AS p_rt, lag(event_time) OVER w AS p_et
           FROM app_events WINDOW w AS (PARTITION BY distinct_id ORDER BY receive_time, event_time))
SELECT event_date, count(*) AS n_rows, count(*) FILTER (WHERE delay > 600) AS late_rows, max(delay) AS max_delay_s,
       quantile_cont(delay, 0.99) AS p99_delay_s,
       count(*) FILTER (WHERE p_rt < receive_time AND event_time < p_et) AS out_of_order
FROM d GROUP BY event_date
