WITH sessions AS (
    SELECT * FROM event_store
    WHERE subresource = 'exec' AND stage = 'ResponseComplete' AND outcome = 'success' AND event_start < event_end
), starts AS (
    SELECT *,
        (SELECT count(*) FROM sessions other
            WHERE other.cluster_name IS NOT DISTINCT FROM s.cluster_name
                AND other.namespace_name IS NOT DISTINCT FROM s.namespace_name
                AND other.event_start <= s.event_start AND s.event_start < other.event_end) AS open_now,
        max(event_end) OVER (PARTITION BY cluster_name, namespace_name ORDER BY event_start
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM sessions s
)
SELECT cluster_name, namespace_name, count(*) AS sessions, max(open_now) AS peak_sessions,
    first(event_start ORDER BY open_now DESC, event_start) AS peak_at,
    sum(greatest(epoch_us(event_end) - epoch_us(greatest(event_start, busy_until)), 0))::BIGINT AS busy_micros
FROM starts
GROUP BY ALL
