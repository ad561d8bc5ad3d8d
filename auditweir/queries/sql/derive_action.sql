SELECT msg_partition, msg_offset, row_id, verb, subresource, event_action FROM raw_events
