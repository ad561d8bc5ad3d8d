SELECT msg_key, min(msg_offset) AS start_offset, arg_min(msg_time, msg_offset) AS granted_at,
    max(msg_offset) FILTER (msg_value IS NULL) AS end_offset,
    max(msg_time) FILTER (msg_value IS NULL) AS revoked_at,
    count(msg_value) AS grants
FROM (
    SELECT *, count(*) FILTER (msg_value IS NULL) OVER (PARTITION BY msg_key ORDER BY msg_offset DESC) AS period
    FROM allowlist_changes
)
GROUP BY msg_key, period
HAVING grants > 0
