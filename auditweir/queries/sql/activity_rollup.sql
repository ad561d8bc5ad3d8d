SELECT (3 - bit_count(grouping(event_day, cluster_name, namespace_name)))::INTEGER AS depth,
    event_day, cluster_name, namespace_name, count(*) AS events,
    count(DISTINCT event_id) AS requests, count(DISTINCT user_name) AS users,
    count(*) FILTER (outcome = 'failure') AS failures, count(*) FILTER (NOT approved_exec) AS unapproved_execs
FROM (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_day FROM event_store)
GROUP BY ROLLUP (event_day, cluster_name, namespace_name)
HAVING count(*) > 0
