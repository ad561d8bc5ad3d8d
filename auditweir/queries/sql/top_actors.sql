SELECT event_day, cluster_name, user_name,
    (row_number() OVER (PARTITION BY event_day, cluster_name ORDER BY count(*) DESC, user_name))::INTEGER AS place,
    count(*) AS requests, count(*) FILTER (outcome = 'failure') AS failures,
    count(*) / sum(count(*)) OVER (PARTITION BY event_day, cluster_name) AS request_share
FROM (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_day FROM event_store)
WHERE stage = 'ResponseComplete' AND event_time IS NOT NULL AND user_name IS NOT NULL
GROUP BY event_day, cluster_name, user_name
QUALIFY place <= 10
