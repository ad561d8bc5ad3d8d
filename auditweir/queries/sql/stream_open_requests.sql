SELECT event_id, precise_time AS started_at, user_name, cluster_name, event_action
FROM raw_events
ANTI JOIN (SELECT event_id FROM raw_events WHERE stage IN ('ResponseComplete', 'Panic')) USING (event_id)
WHERE stage = 'ResponseStarted' AND event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
