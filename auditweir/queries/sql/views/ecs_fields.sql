-- The typed leaves of every ECS topic record.
SELECT *,
    CASE WHEN regexp_full_match(timestamp_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)', 'i')
        THEN try_cast(upper(timestamp_text) AS TIMESTAMPTZ) END AS event_time
FROM (
    SELECT *,
        if(json_type(doc, '$."@timestamp"') = 'VARCHAR', doc ->> '$."@timestamp"', NULL) AS timestamp_text,
        if(json_type(doc, '$.event.id') = 'VARCHAR', doc ->> '$.event.id', NULL) AS event_id,
        if(json_type(doc, '$.event.start') = 'VARCHAR', doc ->> '$.event.start', NULL) AS event_start,
        if(json_type(doc, '$.event.end') = 'VARCHAR', doc ->> '$.event.end', NULL) AS event_end,
        if(json_type(doc, '$.event.type') = 'ARRAY', [
            if(json_type(x) = 'VARCHAR', x ->> '$', NULL) FOR x IN json_extract(doc, '$.event.type[*]')
        ], NULL) AS event_type,
        if(json_type(doc, '$.event.kind') = 'VARCHAR', doc ->> '$.event.kind', NULL) AS event_kind,
        if(json_type(doc, '$.event.action') = 'VARCHAR', doc ->> '$.event.action', NULL) AS event_action,
        if(json_type(doc, '$.event.outcome') = 'VARCHAR', doc ->> '$.event.outcome', NULL) AS outcome,
        if(json_type(doc, '$.event.dataset') = 'VARCHAR', doc ->> '$.event.dataset', NULL) AS event_dataset,
        if(json_type(doc, '$.user.name') = 'VARCHAR', doc ->> '$.user.name', NULL) AS user_name,
        if(json_type(doc, '$.user.id') = 'VARCHAR', doc ->> '$.user.id', NULL) AS user_uid,
        if(json_type(doc, '$.user.roles') = 'ARRAY', [
            if(json_type(x) = 'VARCHAR', x ->> '$', NULL) FOR x IN json_extract(doc, '$.user.roles[*]')
        ], NULL) AS user_roles,
        if(json_type(doc, '$.source.ip') = 'VARCHAR', doc ->> '$.source.ip', NULL) AS source_ip,
        if(json_type(doc, '$.k8s.audit.stage') = 'VARCHAR', doc ->> '$.k8s.audit.stage', NULL) AS stage,
        if(json_type(doc, '$.k8s.audit.level') = 'VARCHAR', doc ->> '$.k8s.audit.level', NULL) AS audit_level,
        if(json_type(doc, '$.k8s.audit.verb') = 'VARCHAR', doc ->> '$.k8s.audit.verb', NULL) AS verb,
        if(json_type(doc, '$.k8s.audit.subresource') = 'VARCHAR',
            doc ->> '$.k8s.audit.subresource', NULL) AS subresource,
        if(json_type(doc, '$.k8s.audit.request_uri') = 'VARCHAR',
            doc ->> '$.k8s.audit.request_uri', NULL) AS request_uri,
        if(json_type(doc, '$.k8s.audit.stage_timestamp_raw') = 'VARCHAR',
            doc ->> '$.k8s.audit.stage_timestamp_raw', NULL) AS stage_timestamp_raw,
        if(json_type(doc, '$.k8s.audit.row_id') = 'VARCHAR', doc ->> '$.k8s.audit.row_id', NULL) AS row_id,
        if(json_type(doc, '$.k8s.audit.exec_command') = 'ARRAY', [
            if(json_type(x) = 'VARCHAR', x ->> '$', NULL) FOR x IN json_extract(doc, '$.k8s.audit.exec_command[*]')
        ], NULL) AS exec_command,
        if(json_type(doc, '$.k8s.audit.authz_decision') = 'VARCHAR',
            doc ->> '$.k8s.audit.authz_decision', NULL) AS authz_decision,
        if(json_type(doc, '$.orchestrator.type') = 'VARCHAR', doc ->> '$.orchestrator.type', NULL) AS orchestrator_type,
        if(json_type(doc, '$.orchestrator.cluster.name') = 'VARCHAR',
            doc ->> '$.orchestrator.cluster.name', NULL) AS cluster_name,
        if(json_type(doc, '$.orchestrator.namespace') = 'VARCHAR',
            doc ->> '$.orchestrator.namespace', NULL) AS namespace_name,
        if(json_type(doc, '$.orchestrator.resource.type') = 'VARCHAR',
            doc ->> '$.orchestrator.resource.type', NULL) AS resource_type,
        if(json_type(doc, '$.orchestrator.resource.name') = 'VARCHAR',
            doc ->> '$.orchestrator.resource.name', NULL) AS resource_name,
        if(json_type(doc, '$.http.request.method') = 'VARCHAR', doc ->> '$.http.request.method', NULL) AS http_method,
        if(json_type(doc, '$.http.response.status_code') LIKE '%BIGINT',
            try_cast(doc ->> '$.http.response.status_code' AS INTEGER), NULL) AS status_code,
        if(json_type(doc, '$.user_agent.original') = 'VARCHAR', doc ->> '$.user_agent.original', NULL) AS user_agent,
        if(json_type(doc, '$.k8s.audit.approved_exec') = 'BOOLEAN',
            (doc ->> '$.k8s.audit.approved_exec') = 'true', NULL) AS approved_exec
    FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS doc FROM ecs_topic)
)
