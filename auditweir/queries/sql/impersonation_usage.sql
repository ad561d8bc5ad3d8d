SELECT cluster_name, user_name, doc ->> '$.impersonatedUser.username' AS impersonated_user,
    count(DISTINCT event_id) AS requests,
    count(DISTINCT event_id) FILTER (outcome = 'failure') AS failed_requests,
    count(DISTINCT event_id) FILTER (subresource = 'exec') AS exec_requests,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM raw_events
WHERE json_type(doc, '$.impersonatedUser.username') = 'VARCHAR'
GROUP BY ALL
