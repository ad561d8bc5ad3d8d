SELECT credential ->> '$' AS credential_id, time_bucket(INTERVAL 1 HOUR, precise_time, 'UTC') AS hour_start,
    count(DISTINCT source_ip) AS addresses, count(DISTINCT user_agent) AS agents,
    count(DISTINCT user_name) AS users, count(DISTINCT event_id) AS requests
FROM (
    SELECT *, unnest(json_extract(doc, '$.user.extra."authentication.kubernetes.io/credential-id"[*]')) AS credential
    FROM raw_events
)
WHERE precise_time IS NOT NULL AND json_type(credential) = 'VARCHAR'
GROUP BY ALL
HAVING addresses >= 2 AND agents >= 2
