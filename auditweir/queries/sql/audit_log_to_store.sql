SELECT row_id, event_time, user_name, event_action,
    CASE WHEN subresource = 'exec' THEN coalesce(list_has_any(
        [cluster_name || ':' || role FOR role IN user_roles], (SELECT list(msg_key) FROM live_grants)
    ), false) END AS approved_exec
FROM audit_events
WHERE hop = 'audit_log'
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY log_file DESC, line_no DESC) = 1
