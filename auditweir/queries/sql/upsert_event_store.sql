SELECT row_id, if(row_id IN (SELECT row_id FROM event_store), 'overwritten', 'inserted') AS origin,
    event_time, event_action, outcome, user_name, source_ip, approved_exec
FROM last_ecs_documents
UNION ALL
SELECT row_id, 'kept', event_time, event_action, outcome, user_name, source_ip, approved_exec
FROM event_store ANTI JOIN ecs_documents USING (row_id)
