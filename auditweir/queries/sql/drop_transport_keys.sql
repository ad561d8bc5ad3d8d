SELECT * EXCLUDE (msg_time, topic, msg_key, msg_value, doc, event_time) FROM ecs_fields
