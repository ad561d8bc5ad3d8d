SELECT msg_partition, msg_offset,
    CASE WHEN regexp_full_match(coalesce(msg_value, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
        ELSE 'wrong_kind' END AS reason,
    msg_value
FROM audit_fields
WHERE hop = 'raw_topic' AND kind IS DISTINCT FROM 'Event'
