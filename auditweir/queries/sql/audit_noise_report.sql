SELECT user_name, verb, resource_type, count(*) AS records, sum(strlen(msg_value))::BIGINT AS total_bytes,
    total_bytes / sum(total_bytes) OVER () AS byte_share,
    sum(total_bytes) OVER (ORDER BY total_bytes DESC) / sum(total_bytes) OVER () AS cumulative_share
FROM raw_events
GROUP BY user_name, verb, resource_type
