SELECT row_id, event_time, user_name, cluster_name, namespace_name, resource_name AS pod_name,
    array_to_string(exec_command, ' ') AS command
FROM last_raw_events
WHERE subresource = 'exec' AND NOT coalesce(list_has_any(
    [cluster_name || ':' || role FOR role IN user_roles], (SELECT list(msg_key) FROM live_grants)
), false)
