SELECT msg_partition, msg_offset, row_id, user_name, user_uid, user_roles, source_ip FROM raw_events
