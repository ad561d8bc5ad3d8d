-- The true counts that approx_distinct_actors estimates.
WITH days AS (SELECT *, event_time::DATE AS day FROM event_store WHERE event_time IS NOT NULL)
SELECT d.cluster_name, d.day AS event_day, count(*) FILTER (e.day = d.day) AS events,
    count(DISTINCT user_name) FILTER (e.day = d.day) AS users,
    count(DISTINCT source_ip) FILTER (e.day = d.day) AS addresses,
    count(DISTINCT user_name) AS users_7d, count(DISTINCT source_ip) AS addresses_7d
FROM (SELECT DISTINCT cluster_name, day FROM days) d
JOIN days e ON e.cluster_name IS NOT DISTINCT FROM d.cluster_name AND e.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
