SELECT * FROM allowlist_topic WHERE msg_value IS NULL OR json_valid(msg_value)
