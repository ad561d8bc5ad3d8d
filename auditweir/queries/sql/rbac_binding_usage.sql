SELECT cluster_name, piece.binding_kind, piece.binding_name, piece.role_kind, piece.role_name,
    count(DISTINCT event_id) AS requests,
    count(DISTINCT event_id) FILTER (subresource = 'exec') AS exec_requests,
    count(DISTINCT user_name) AS users
FROM (
    SELECT *, regexp_extract(
        authz_reason,
        '^RBAC: allowed by (RoleBinding|ClusterRoleBinding) "([^"]*)" of (Role|ClusterRole) "([^"]*)"',
        ['binding_kind', 'binding_name', 'role_kind', 'role_name']
    ) AS piece
    FROM raw_events
)
WHERE piece.binding_kind != ''
GROUP BY ALL
