SELECT row_id, count(*) AS records,
    count(DISTINCT (event_start, stage_timestamp_raw, request_uri, user_name, cluster_name)) AS distinct_events,
    count(DISTINCT user_name) AS users, min(msg_time) AS first_written, max(msg_time) AS last_written
FROM raw_events
GROUP BY row_id
HAVING distinct_events > 1
