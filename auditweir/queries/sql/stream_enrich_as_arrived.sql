WITH execs AS (
    SELECT * FROM raw_events WHERE subresource = 'exec'
), approved AS (
    SELECT DISTINCT e.msg_partition, e.msg_offset, true AS covered
    FROM (SELECT *, cluster_name || ':' || unnest(user_roles) AS msg_key FROM execs) e
    JOIN allowlist_changes c ON c.msg_key = e.msg_key AND c.msg_time <= e.msg_time
    GROUP BY e.msg_partition, e.msg_offset, e.msg_key
    HAVING arg_max(c.msg_value IS NOT NULL, c.msg_offset)
)
SELECT msg_partition, msg_offset, user_name, covered IS NOT NULL AS approved_exec
FROM execs LEFT JOIN approved USING (msg_partition, msg_offset)
