SELECT msg_key, arg_max(msg_value IS NOT NULL, msg_offset) AS is_live, max(msg_offset) AS last_offset,
    arg_max(msg_time, msg_offset) AS changed_at, count(msg_value) AS grants, count(*) - count(msg_value) AS revocations
FROM allowlist_changes
GROUP BY msg_key
