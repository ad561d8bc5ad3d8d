SELECT msg_partition, msg_offset, stage_timestamp_raw, timestamp_text, precise_time FROM raw_events
