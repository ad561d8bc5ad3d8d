SELECT msg_offset, msg_partition, topic, msg_time AS date, msg_key AS key,
    CASE WHEN doc IS NULL THEN 'invalid' WHEN json_type(doc) != 'OBJECT' THEN 'other_value' END AS error,
    * EXCLUDE (msg_offset, msg_partition, msg_time, topic, msg_key, msg_value, doc, event_time)
FROM ecs_fields
