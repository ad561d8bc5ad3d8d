SELECT hop, count(class) AS records_read,
    count(*) FILTER (class = 'malformed') AS malformed,
    count(*) FILTER (class = 'other') AS non_events,
    count(*) FILTER (class = 'usable') AS emitted,
    emitted - count(DISTINCT row_id) FILTER (class = 'usable') AS duplicates
FROM (VALUES ('audit_log'), ('raw_topic'), ('ecs_topic')) hops(hop)
LEFT JOIN (
    SELECT hop, CASE WHEN doc IS NULL THEN 'malformed' WHEN kind = 'Event' THEN 'usable' ELSE 'other' END AS class,
        coalesce(event_id, 'None') || ':' || coalesce(stage, 'None') AS row_id
    FROM audit_fields
    UNION ALL
    SELECT 'ecs_topic', CASE WHEN doc IS NULL THEN 'malformed' WHEN row_id IS NULL THEN 'other' ELSE 'usable' END,
        row_id
    FROM ecs_fields
) USING (hop)
GROUP BY hop
