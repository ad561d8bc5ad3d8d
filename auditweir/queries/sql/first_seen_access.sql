WITH accesses AS (
    SELECT *, event_time <= max(event_time) OVER () - INTERVAL 168 HOURS AS in_history
    FROM event_store WHERE user_name || cluster_name || resource_type IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_name, cluster_name, namespace_name, resource_type, min(event_time) AS first_seen,
    first(row_id ORDER BY event_time, row_id) AS first_row_id, count(DISTINCT event_id) AS requests
FROM accesses
WHERE user_name IN (SELECT user_name FROM accesses WHERE in_history)
GROUP BY ALL
HAVING NOT bool_or(in_history)
