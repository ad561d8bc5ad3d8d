SELECT r.rule_id, r.rule_name, r.severity, r.min_requests, r.window_minutes,
    e.row_id, e.event_id, e.event_time, e.user_name
FROM event_store e JOIN detection_rules r
    ON (r.actions IS NULL OR list_contains(r.actions, e.event_action))
    AND (r.resource_type IS NULL OR e.resource_type = r.resource_type)
    AND (r.outcome IS NULL OR e.outcome = r.outcome)
    AND (r.user_prefix IS NULL OR starts_with(e.user_name, r.user_prefix))
    AND (r.command_text IS NULL
        OR e.exec_command IS NOT NULL AND contains(coalesce(array_to_string(e.exec_command, ' '), ''), r.command_text))
WHERE r.enabled
