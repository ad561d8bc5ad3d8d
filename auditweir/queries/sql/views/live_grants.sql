SELECT msg_key, msg_offset, msg_time,
    if(json_type(doc, '$.approved_by') = 'VARCHAR', doc ->> '$.approved_by', NULL) AS approved_by,
    if(json_type(doc, '$.reason') = 'VARCHAR', doc ->> '$.reason', NULL) AS reason
FROM (
    SELECT *, try_cast(msg_value AS JSON) AS doc FROM allowlist_changes
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY msg_key)
)
WHERE msg_value IS NOT NULL
