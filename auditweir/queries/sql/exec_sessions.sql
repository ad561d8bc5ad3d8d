SELECT event_id,
    min(event_end) FILTER (stage = 'ResponseStarted') AS started_at,
    max(event_end) FILTER (stage IN ('ResponseComplete', 'Panic')) AS ended_at,
    epoch_us(ended_at) - epoch_us(started_at) AS duration_micros,
    CASE WHEN bool_or(outcome = 'failure') THEN 'refused'
        WHEN duration_micros IS NOT NULL THEN 'closed'
        WHEN started_at IS NOT NULL THEN 'open'
        WHEN ended_at IS NOT NULL THEN 'end_only'
        ELSE 'unknown' END AS state,
    min(user_name) AS user_name, min(cluster_name) AS cluster_name, min(resource_name) AS pod_name,
    min(approved_exec) AS approved
FROM event_store
WHERE subresource = 'exec' AND event_id IS NOT NULL
GROUP BY event_id
