SELECT DISTINCT event_id, user_name, cluster_name, namespace_name, resource_name AS pod_name,
    coalesce(array_to_string(exec_command, ' '), '') AS command
FROM ecs_documents
WHERE subresource = 'exec' AND NOT approved_exec
