SELECT row_id, user_name, cluster_name,
    coalesce(e.approved_exec, row_id IN (
        SELECT row_id FROM stored_keys JOIN event_store USING (row_id) JOIN allowlist_changes USING (msg_key)
        WHERE subresource = 'exec' AND approved_exec IS NULL AND msg_time <= coalesce(event_start, event_time)
        GROUP BY row_id, msg_key
        HAVING arg_max(msg_value IS NOT NULL, msg_offset)
    )) AS approved_exec,
    e.approved_exec IS NULL AS backfilled
FROM event_store e
WHERE subresource = 'exec'
