SELECT msg_partition, msg_offset, row_id, status_code, outcome FROM raw_events
