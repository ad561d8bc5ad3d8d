SELECT * FROM (
    SELECT msg_partition, msg_offset, unnest(CASE WHEN json_type(doc) = 'OBJECT' THEN [
        if(list_sort(list_distinct(json_keys(doc)))
            != ['@timestamp', 'event', 'http', 'k8s', 'orchestrator', 'source', 'user', 'user_agent'], 'shape', NULL),
        if(row_id IS DISTINCT FROM coalesce(event_id, 'None') || ':' || coalesce(stage, 'None'), 'row_id', NULL),
        if(regexp_matches(stage_timestamp_raw, '\.\d{3,}Z$')
            AND timestamp_text IS DISTINCT FROM regexp_replace(stage_timestamp_raw, '(\.\d{3})\d*Z$', '\1Z'),
            'timestamp', NULL),
        if(approved_exec IS NOT NULL AND subresource IS DISTINCT FROM 'exec', 'stray_stamp', NULL)
    ] ELSE ['unreadable'] END) AS failed_check
    FROM ecs_fields
)
WHERE failed_check IS NOT NULL
