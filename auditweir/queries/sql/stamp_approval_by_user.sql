SELECT row_id, namespace_name, user_name,
    CASE WHEN subresource = 'exec' THEN msg_key IS NOT NULL END AS approved_exec
FROM event_store LEFT JOIN live_user_keys ON msg_key = namespace_name || ':' || user_name
