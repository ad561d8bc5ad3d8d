SELECT source_ip, time_bucket(INTERVAL 5 MINUTES, precise_time, 'UTC') - to_minutes(back) AS window_start,
    count(DISTINCT event_id) AS denied_requests, count(DISTINCT user_name) AS users
FROM (SELECT *, unnest([0, 5]) AS back FROM raw_events)
WHERE status_code IN (401, 403) AND precise_time IS NOT NULL AND event_id IS NOT NULL AND source_ip IS NOT NULL
GROUP BY ALL
HAVING denied_requests >= 5
