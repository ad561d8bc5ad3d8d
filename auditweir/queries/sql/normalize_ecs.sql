SELECT msg_partition, msg_offset, row_id, event_time, event_id, event_start, event_end, event_type, event_kind,
    event_action, outcome, event_dataset, user_name, user_uid, user_roles, source_ip, stage, audit_level, verb,
    subresource, request_uri, stage_timestamp_raw, exec_command, authz_decision, orchestrator_type, cluster_name,
    namespace_name, resource_type, resource_name, http_method, status_code, user_agent
FROM raw_events
