SELECT cluster_name, user_name, subresource, count(DISTINCT event_id) AS requests,
    count(DISTINCT (namespace_name, resource_name)) FILTER (namespace_name || resource_name IS NOT NULL) AS pods,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM event_store ANTI JOIN covered_rows USING (row_id)
WHERE subresource IN ('attach', 'portforward') AND outcome = 'success'
GROUP BY ALL
