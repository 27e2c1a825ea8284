WITH cohorts AS (SELECT DISTINCT distinct_id AS user_id, event_date AS cohort_date FROM app_events WHERE event = 'firstLogin'), d AS (SELECT c.user_id, c.cohort_date, count(e.event) FILTER (WHERE e.event = 'subscribe' AND e.action_type = '关注') AS sub, count(e.event) FILTER (WHERE e.event = 'subscribe' AND e.action_type = '取关') AS unsub, count(e.event) FILTER (WHERE e.event = 'payOrder') AS purchase, count(e.event) FILTER (WHERE e.event = 'share') AS share, count(e.event) FILTER (WHERE e.event = 'favorite') AS favorite, count(e.event) FILTER (WHERE e.event = 'reviewDetail') AS read FROM cohorts c LEFT JOIN app_events e ON e.distinct_id = c.user_id AND e.event_date = c.cohort_date GROUP BY c.user_id, c.cohort_date) SELECT 'sub' AS column_name, count(sub) AS n, avg(sub)::DOUBLE AS mean, CASE WHEN count(sub) >= 2 THEN stddev_samp(sub) END AS std, min(sub)::DOUBLE AS min, quantile_cont(sub, 0.25)::DOUBLE AS p25, quantile_cont(sub, 0.5)::DOUBLE AS p50, quantile_cont(sub, 0.75)::DOUBLE AS p75, max(sub)::DOUBLE AS max FROM d UNION ALL SELECT 'unsub' AS column_name, count(unsub) AS n, avg(unsub)::DOUBLE AS mean, CASE WHEN count(unsub) >= 2 THEN stddev_samp(unsub) END AS std, min(unsub)::DOUBLE AS min, quantile_cont(unsub, 0.25)::DOUBLE AS p25, quantile_cont(unsub, 0.5)::DOUBLE AS p50, quantile_cont(unsub, 0.75)::DOUBLE AS p75, max(unsub)::DOUBLE AS max FROM d UNION ALL SELECT 'purchase' AS column_name, count(purchase) AS n, avg(purchase)::DOUBLE AS mean, CASE WHEN count(purchase) >= 2 THEN stddev_samp(purchase) END AS std, min(purchase)::DOUBLE AS min, quantile_cont(purchase, 0.25)::DOUBLE AS p25, quantile_cont(purchase, 0.5)::DOUBLE AS p50, quantile_cont(purchase, 0.75)::DOUBLE AS p75, max(purchase)::DOUBLE AS max FROM d UNION ALL SELECT 'share' AS column_name, count(share) AS n, avg(share)::DOUBLE AS mean, CASE WHEN count(share) >= 2 THEN stddev_samp(share) END AS std, min(share)::DOUBLE AS min, quantile_cont(share, 0.25)::DOUBLE AS p25, quantile_cont(share, 0.5)::DOUBLE AS p50, quantile_cont(share, 0.75)::DOUBLE AS p75, max(share)::DOUBLE AS max FROM d UNION ALL SELECT 'favorite' AS column_name, count(favorite) AS n, avg(favorite)::DOUBLE AS mean, CASE WHEN count(favorite) >= 2 THEN stddev_samp(favorite) END AS std, min(favorite)::DOUBLE AS min, quantile_cont(favorite, 0.25)::DOUBLE AS p25, quantile_cont(favorite, 0.5)::DOUBLE AS p50, quantile_cont(favorite, 0.75)::DOUBLE AS p75, max(favorite)::DOUBLE AS max FROM d UNION ALL SELECT 'read' AS column_name, count(read) AS n, avg(read)::DOUBLE AS mean, CASE WHEN count(read) >= 2 THEN stddev_samp(read) END AS std, min(read)::DOUBLE AS min, quantile_cont(read, 0.25)::DOUBLE AS p25, quantile_cont(read, 0.5)::DOUBLE AS p50, quantile_cont(read, 0.75)::DOUBLE AS p75, max(read)::DOUBLE AS max FROM d
