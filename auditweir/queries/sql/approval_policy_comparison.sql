SELECT cluster_name, namespace_name, count(*) AS exec_events,
    count(*) FILTER (by_group AND by_user) AS by_both,
    count(*) FILTER (by_group AND NOT by_user) AS by_group_only,
    count(*) FILTER (by_user AND NOT by_group) AS by_user_only,
    count(*) FILTER (NOT by_group AND NOT by_user) AS by_neither
FROM (
    SELECT *, row_id IN (SELECT row_id FROM covered_rows) AS by_group, msg_key IS NOT NULL AS by_user
    FROM event_store LEFT JOIN live_user_keys ON msg_key = namespace_name || ':' || user_name
    WHERE subresource = 'exec'
)
GROUP BY ALL
