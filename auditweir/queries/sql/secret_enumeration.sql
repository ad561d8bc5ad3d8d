WITH reads AS (
    SELECT * FROM event_store
    WHERE stage = 'ResponseComplete' AND verb = 'get' AND resource_type = 'secrets' AND outcome = 'success'
        AND resource_name IS NOT NULL
)
SELECT r.row_id, r.user_name, r.event_time,
    count(DISTINCT (w.cluster_name, w.namespace_name, w.resource_name)) AS distinct_secrets, count(*) AS window_reads
FROM reads r JOIN reads w
    ON w.user_name = r.user_name AND w.event_time BETWEEN r.event_time - INTERVAL 10 MINUTES AND r.event_time
GROUP BY ALL
HAVING distinct_secrets >= 5
