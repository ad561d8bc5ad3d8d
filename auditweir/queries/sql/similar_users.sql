WITH footprints AS (
    SELECT *, count(*) OVER (PARTITION BY user_name) AS size
    FROM (
        SELECT DISTINCT user_name, cluster_name, namespace_name, resource_type FROM event_store
        WHERE outcome = 'success' AND user_name || cluster_name || namespace_name || resource_type IS NOT NULL
    )
)
SELECT a.user_name AS user_a, b.user_name AS user_b, count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM footprints a JOIN footprints b USING (cluster_name, namespace_name, resource_type)
WHERE a.user_name < b.user_name AND a.size >= 3 AND b.size >= 3
GROUP BY a.user_name, b.user_name, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
