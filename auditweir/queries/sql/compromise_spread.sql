WITH RECURSIVE arrivals AS (
    SELECT cluster_name, namespace_name, event_start, true AS is_entry
    FROM exec_steps
    WHERE home IS NULL AND event_start IS NOT NULL
        AND event_id IN (SELECT event_id FROM exec_reviews WHERE verdict = 'harmful')
    UNION
    SELECT s.cluster_name, s.namespace_name, s.event_start, false
    FROM arrivals a JOIN exec_steps s
        ON s.cluster_name = a.cluster_name AND s.home = a.namespace_name AND s.event_start > a.event_start
)
SELECT cluster_name, namespace_name, min(event_start) AS reached_at,
    first(is_entry ORDER BY event_start, is_entry DESC) AS by_entry
FROM arrivals
GROUP BY ALL
