SELECT msg_key FROM user_allowlist_topic
WHERE msg_value IS NULL OR json_valid(msg_value)
GROUP BY msg_key
HAVING arg_max(msg_value IS NOT NULL, msg_offset)
