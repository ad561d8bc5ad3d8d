SELECT msg_partition, msg_offset, row_id, authz_decision FROM raw_events
