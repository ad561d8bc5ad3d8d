SELECT msg_partition, msg_offset, event_id, stage, row_id FROM raw_events
