SELECT row_id, event_time, user_name, msg_time AS event_ingested, true AS has_ingested FROM last_raw_events
UNION ALL
SELECT row_id, date_trunc('millisecond', event_time), user_name, NULL, false
FROM event_store ANTI JOIN raw_events USING (row_id)
