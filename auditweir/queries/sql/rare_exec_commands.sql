SELECT array_to_string(exec_command, ' ') AS command, count(DISTINCT user_name) AS users,
    count(DISTINCT event_id) AS requests, count(DISTINCT cluster_name) AS clusters,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM event_store
WHERE subresource = 'exec' AND command != ''
GROUP BY ALL
HAVING users <= 2
