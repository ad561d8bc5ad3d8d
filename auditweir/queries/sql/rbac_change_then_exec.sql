SELECT e.row_id, user_name, cluster_name, count(*) AS changes,
    last(c.row_id ORDER BY c.event_start, c.row_id) AS change_row_id,
    min(epoch_us(e.event_start) - epoch_us(c.event_start)) AS gap_micros
FROM event_store e JOIN event_store c USING (user_name, cluster_name)
WHERE e.subresource = 'exec' AND e.stage = 'ResponseStarted' AND e.outcome = 'success'
    AND c.stage = 'ResponseComplete' AND c.outcome = 'success' AND c.verb IN ('create', 'update', 'patch')
    AND c.resource_type IN ('roles', 'clusterroles', 'rolebindings', 'clusterrolebindings')
    AND c.event_start BETWEEN e.event_start - INTERVAL 60 MINUTES AND e.event_start
GROUP BY ALL
