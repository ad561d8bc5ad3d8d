SELECT msg_partition, msg_offset, row_id, event_time, msg_time AS event_ingested,
    epoch_us(msg_time) - epoch_us(event_time) AS delay_micros
FROM raw_events
