SELECT msg_partition, msg_offset, row_id, stage, event_type FROM raw_events
