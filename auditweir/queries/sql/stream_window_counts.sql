SELECT time_bucket(INTERVAL 1 HOUR, event_time, 'UTC') AS window_start, cluster_name, outcome,
    count(DISTINCT row_id) AS events, count(DISTINCT row_id) FILTER (subresource = 'exec') AS exec_events
FROM ecs_documents
WHERE event_time IS NOT NULL
GROUP BY ALL
