SELECT msg_partition, msg_offset, if(json_type(doc) = 'OBJECT', 'object', 'other_value') AS json_form, kind
FROM audit_fields
WHERE hop = 'raw_topic' AND doc IS NOT NULL
