SELECT msg_key,
    if(contains(msg_key, ':'), split_part(msg_key, ':', 1), NULL) AS cluster_name,
    if(contains(msg_key, ':'), substr(msg_key, strpos(msg_key, ':') + 1), NULL) AS group_name,
    msg_offset, msg_time AS granted_at, approved_by, reason
FROM live_grants
