SELECT msg_partition, msg_offset, msg_time AS date, topic,
    CASE WHEN doc IS NULL THEN 'invalid' WHEN json_type(doc) != 'OBJECT' THEN 'other_value' END AS error,
    msg_key AS key, row_id AS payload_row_id
FROM ecs_fields
