WITH pods AS (
    SELECT *, stage = 'ResponseComplete' AND coalesce(subresource, '') = '' AS on_pod_itself
    FROM event_store WHERE resource_type = 'pods' AND outcome = 'success'
), lives AS (
    SELECT c.row_id, cluster_name, namespace_name, resource_name, c.user_name AS created_by,
        c.event_start AS created_at, min(d.event_start) AS deleted_at
    FROM pods c JOIN pods d USING (cluster_name, namespace_name, resource_name)
    WHERE c.on_pod_itself AND c.verb = 'create' AND d.on_pod_itself AND d.verb = 'delete'
        AND d.event_start > c.event_start
    GROUP BY ALL
)
SELECT lives.row_id, cluster_name, namespace_name, resource_name AS pod_name, created_by, created_at, deleted_at,
    count(DISTINCT event_id) AS exec_requests
FROM lives JOIN pods USING (cluster_name, namespace_name, resource_name)
WHERE deleted_at <= created_at + INTERVAL 60 MINUTES
    AND subresource = 'exec' AND event_id IS NOT NULL AND event_start BETWEEN created_at AND deleted_at
GROUP BY ALL
