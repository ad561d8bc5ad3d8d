-- The typed fields of every log line and raw record.
SELECT *,
    CASE WHEN regexp_full_match(stage_timestamp_raw, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)', 'i')
        THEN try_cast(upper(stage_timestamp_raw) AS TIMESTAMPTZ) END AS precise_time
FROM (
    SELECT *,
        if(json_type(doc, '$.kind') = 'VARCHAR', doc ->> '$.kind', NULL) AS kind,
        if(json_type(doc, '$.level') = 'VARCHAR', doc ->> '$.level', NULL) AS audit_level,
        if(json_type(doc, '$.auditID') = 'VARCHAR', doc ->> '$.auditID', NULL) AS event_id,
        if(json_type(doc, '$.stage') = 'VARCHAR', doc ->> '$.stage', NULL) AS stage,
        if(json_type(doc, '$.requestURI') = 'VARCHAR', doc ->> '$.requestURI', NULL) AS request_uri,
        if(json_type(doc, '$.verb') = 'VARCHAR', doc ->> '$.verb', NULL) AS verb,
        if(json_type(doc, '$.user.username') = 'VARCHAR', doc ->> '$.user.username', NULL) AS user_name,
        if(json_type(doc, '$.user.uid') = 'VARCHAR', doc ->> '$.user.uid', NULL) AS user_uid,
        if(json_type(doc, '$.sourceIPs[0]') = 'VARCHAR', doc ->> '$.sourceIPs[0]', NULL) AS source_ip,
        if(json_type(doc, '$.userAgent') = 'VARCHAR', doc ->> '$.userAgent', NULL) AS user_agent,
        if(json_type(doc, '$.objectRef.resource') = 'VARCHAR', doc ->> '$.objectRef.resource', NULL) AS resource_type,
        if(json_type(doc, '$.objectRef.namespace') = 'VARCHAR',
            doc ->> '$.objectRef.namespace', NULL) AS namespace_name,
        if(json_type(doc, '$.objectRef.name') = 'VARCHAR', doc ->> '$.objectRef.name', NULL) AS resource_name,
        if(json_type(doc, '$.objectRef.subresource') = 'VARCHAR',
            doc ->> '$.objectRef.subresource', NULL) AS subresource,
        if(json_type(doc, '$.requestReceivedTimestamp') = 'VARCHAR',
            doc ->> '$.requestReceivedTimestamp', NULL) AS event_start,
        if(json_type(doc, '$.stageTimestamp') = 'VARCHAR', doc ->> '$.stageTimestamp', NULL) AS stage_timestamp_raw,
        if(json_type(doc, '$.annotations."authorization.k8s.io/decision"') = 'VARCHAR',
            doc ->> '$.annotations."authorization.k8s.io/decision"', NULL) AS authz_decision,
        if(json_type(doc, '$.annotations."authorization.k8s.io/reason"') = 'VARCHAR',
            doc ->> '$.annotations."authorization.k8s.io/reason"', NULL) AS authz_reason,
        if(json_type(doc, '$.cluster') = 'VARCHAR', doc ->> '$.cluster', NULL) AS cluster_name,
        if(json_type(doc, '$.responseStatus.code') LIKE '%BIGINT',
            try_cast(doc ->> '$.responseStatus.code' AS INTEGER), NULL) AS status_code,
        [if(json_type(x) = 'VARCHAR', x ->> '$', NULL) FOR x IN json_extract(doc, '$.user.groups[*]')] AS user_roles
    FROM audit_texts
)
