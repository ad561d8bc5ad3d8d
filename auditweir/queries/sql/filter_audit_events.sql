SELECT msg_partition, msg_offset, event_id, stage FROM raw_events
