SELECT rule_id, user_name,
    make_timestamptz(epoch_us(event_time) - epoch_us(event_time) % (window_minutes::BIGINT * 60000000)) AS window_start,
    count(DISTINCT event_id) AS requests, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM rule_hits
WHERE window_minutes > 0 AND user_name IS NOT NULL AND event_time IS NOT NULL AND event_id IS NOT NULL
GROUP BY ALL
HAVING requests >= any_value(min_requests)
