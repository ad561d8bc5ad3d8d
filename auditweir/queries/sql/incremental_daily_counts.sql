SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_day, cluster_name, event_action, count(*) AS events,
    count(*) FILTER (NOT approved_exec) AS unapproved_execs
FROM (
    SELECT event_time, cluster_name, event_action, approved_exec FROM last_ecs_documents
    UNION ALL
    SELECT event_time, cluster_name, event_action, approved_exec FROM event_store ANTI JOIN ecs_documents USING (row_id)
)
GROUP BY ALL
