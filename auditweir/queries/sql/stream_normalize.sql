SELECT row_id, event_time, event_type[1] AS event_type, event_action, outcome, user_name, source_ip, cluster_name
FROM raw_events
