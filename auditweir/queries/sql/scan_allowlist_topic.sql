SELECT msg_offset, msg_time, msg_key, msg_value, msg_value IS NULL AS is_tombstone FROM allowlist_topic
