SELECT row_id,
    CASE WHEN NOT published THEN 'missing' WHEN NOT raw THEN 'extra' WHEN differences IS NULL THEN 'match'
        ELSE 'changed' END AS status,
    if(status = 'changed', differences, NULL) AS changed_fields
FROM (
    SELECT row_id, e.row_id IS NOT NULL AS raw, d.row_id IS NOT NULL AS published, array_to_string(list_sort([
        if(e.timestamp_text IS DISTINCT FROM d.timestamp_text, '@timestamp', NULL),
        if(e.event_id IS DISTINCT FROM d.event_id, 'event.id', NULL),
        if(e.event_start IS DISTINCT FROM d.event_start, 'event.start', NULL),
        if(e.event_end IS DISTINCT FROM d.event_end, 'event.end', NULL),
        if(e.event_type IS DISTINCT FROM d.event_type, 'event.type', NULL),
        if(e.event_kind IS DISTINCT FROM d.event_kind, 'event.kind', NULL),
        if(e.event_action IS DISTINCT FROM d.event_action, 'event.action', NULL),
        if(e.outcome IS DISTINCT FROM d.outcome, 'event.outcome', NULL),
        if(e.event_dataset IS DISTINCT FROM d.event_dataset, 'event.dataset', NULL),
        if(e.user_name IS DISTINCT FROM d.user_name, 'user.name', NULL),
        if(e.user_uid IS DISTINCT FROM d.user_uid, 'user.id', NULL),
        if(e.user_roles IS DISTINCT FROM d.user_roles, 'user.roles', NULL),
        if(e.source_ip IS DISTINCT FROM d.source_ip, 'source.ip', NULL),
        if(e.stage IS DISTINCT FROM d.stage, 'k8s.audit.stage', NULL),
        if(e.audit_level IS DISTINCT FROM d.audit_level, 'k8s.audit.level', NULL),
        if(e.verb IS DISTINCT FROM d.verb, 'k8s.audit.verb', NULL),
        if(e.subresource IS DISTINCT FROM d.subresource, 'k8s.audit.subresource', NULL),
        if(e.request_uri IS DISTINCT FROM d.request_uri, 'k8s.audit.request_uri', NULL),
        if(e.stage_timestamp_raw IS DISTINCT FROM d.stage_timestamp_raw, 'k8s.audit.stage_timestamp_raw', NULL),
        if(e.row_id IS DISTINCT FROM d.row_id, 'k8s.audit.row_id', NULL),
        if(e.exec_command IS DISTINCT FROM d.exec_command, 'k8s.audit.exec_command', NULL),
        if(e.authz_decision IS DISTINCT FROM d.authz_decision, 'k8s.audit.authz_decision', NULL),
        if(e.orchestrator_type IS DISTINCT FROM d.orchestrator_type, 'orchestrator.type', NULL),
        if(e.cluster_name IS DISTINCT FROM d.cluster_name, 'orchestrator.cluster.name', NULL),
        if(e.namespace_name IS DISTINCT FROM d.namespace_name, 'orchestrator.namespace', NULL),
        if(e.resource_type IS DISTINCT FROM d.resource_type, 'orchestrator.resource.type', NULL),
        if(e.resource_name IS DISTINCT FROM d.resource_name, 'orchestrator.resource.name', NULL),
        if(e.http_method IS DISTINCT FROM d.http_method, 'http.request.method', NULL),
        if(e.status_code IS DISTINCT FROM d.status_code, 'http.response.status_code', NULL),
        if(e.user_agent IS DISTINCT FROM d.user_agent, 'user_agent.original', NULL)
    ]), ',') AS differences
    FROM last_raw_events e FULL JOIN last_ecs_documents d USING (row_id)
)
