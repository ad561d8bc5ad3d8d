-- Successful execs, with the caller's own namespace as `home` if the caller is a service account.
SELECT cluster_name, namespace_name, event_start, event_id,
    nullif(regexp_extract(user_name, '^system:serviceaccount:([^:]+):[^:]+$', 1), '') AS home
FROM event_store
WHERE subresource = 'exec' AND outcome = 'success'
    AND user_name IS NOT NULL AND cluster_name IS NOT NULL AND namespace_name IS NOT NULL
