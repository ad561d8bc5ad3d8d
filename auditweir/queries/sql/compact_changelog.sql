SELECT msg_key, msg_offset, msg_time, msg_value
FROM allowlist_changes
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY msg_key)
