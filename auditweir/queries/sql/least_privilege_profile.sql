SELECT cluster_name, user_name, namespace_name,
    resource_type || if(subresource != '', '/' || subresource, '') AS resource,
    list_sort(list(DISTINCT verb)) AS verbs, count(DISTINCT event_id) AS requests, max(event_time) AS last_used_at
FROM event_store
WHERE authz_decision = 'allow' AND user_name IS NOT NULL AND verb IS NOT NULL AND resource_type IS NOT NULL
GROUP BY ALL
