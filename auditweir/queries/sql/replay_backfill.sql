SELECT row_id, if(row_id IN (SELECT row_id FROM event_store), 'overwritten', 'inserted') AS origin,
    event_time, event_action, outcome, source_ip
FROM last_raw_events
UNION ALL
SELECT row_id, 'kept', event_time, event_action, outcome, source_ip
FROM event_store ANTI JOIN raw_events USING (row_id)
