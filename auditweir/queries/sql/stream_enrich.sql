SELECT row_id, user_name, cluster_name, subresource,
    CASE WHEN subresource = 'exec' THEN coalesce(list_has_any(
        [cluster_name || ':' || role FOR role IN user_roles], (SELECT list(msg_key) FROM live_grants)
    ), false) END AS approved_exec
FROM raw_events
