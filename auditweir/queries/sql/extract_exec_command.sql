SELECT msg_partition, msg_offset, unnest(range(len(exec_command)))::INTEGER AS argument_no,
    unnest(exec_command) AS argument
FROM raw_events
