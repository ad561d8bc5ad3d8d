SELECT row_id, msg_partition, msg_offset, event_id, stage, approved_exec, copies, versions
FROM last_ecs_documents
JOIN (SELECT row_id, count(*) AS copies, count(DISTINCT msg_value) AS versions FROM ecs_documents GROUP BY row_id)
    USING (row_id)
