SELECT row_id, origin, namespace_name, user_name, judged_at,
    CASE WHEN arg_max(is_grant, msg_offset) FILTER (msg_time <= judged_at) THEN 'approved'
        WHEN bool_or(is_grant) FILTER (msg_time <= judged_at) THEN 'revoked'
        ELSE 'never_granted' END AS status,
    status = 'approved' AS approved_exec,
    coalesce(arg_max(is_grant, msg_offset), false) AS approved_now
FROM (
    SELECT row_id, if(row_id IN (SELECT row_id FROM event_store), 'overwritten', 'inserted') AS origin,
        namespace_name, user_name, msg_time AS judged_at, subresource
    FROM last_raw_events
    UNION ALL
    SELECT row_id, 'kept', namespace_name, user_name, event_start, subresource
    FROM event_store ANTI JOIN raw_events USING (row_id)
)
LEFT JOIN (
    SELECT *, msg_value IS NOT NULL AS is_grant FROM user_allowlist_topic
    WHERE msg_value IS NULL OR json_valid(msg_value)
) ON msg_key = namespace_name || ':' || user_name
WHERE subresource = 'exec'
GROUP BY row_id, origin, namespace_name, user_name, judged_at
