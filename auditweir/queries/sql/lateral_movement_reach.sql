WITH RECURSIVE edges AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_name) AS longest_possible
    FROM (SELECT DISTINCT cluster_name, home, namespace_name FROM exec_steps WHERE home != namespace_name)
), walks AS (
    SELECT cluster_name, home AS origin_namespace, namespace_name, 1 AS hops FROM edges
    UNION
    SELECT w.cluster_name, w.origin_namespace, e.namespace_name, w.hops + 1
    FROM walks w JOIN edges e ON e.cluster_name = w.cluster_name AND e.home = w.namespace_name
    WHERE w.hops < e.longest_possible AND e.namespace_name != w.origin_namespace
)
SELECT cluster_name, origin_namespace, count(*) AS reachable, count(*) FILTER (shortest = 1) AS direct_targets,
    max(shortest) AS max_hops
FROM (SELECT cluster_name, origin_namespace, namespace_name, min(hops) AS shortest FROM walks GROUP BY ALL)
GROUP BY ALL
