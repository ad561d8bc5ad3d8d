SELECT msg_offset, msg_partition, msg_time, topic, msg_key, msg_value FROM raw_topic
