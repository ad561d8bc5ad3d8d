SELECT * FROM ecs_documents
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
