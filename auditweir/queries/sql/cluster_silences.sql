SELECT cluster_name, event_time AS silent_from, coalesce(resumed, horizon) AS silent_until,
    epoch_us(silent_until) - epoch_us(silent_from) AS silent_micros, resumed IS NULL AS ongoing
FROM (
    SELECT *, lead(event_time) OVER (PARTITION BY cluster_name ORDER BY event_time) AS resumed,
        max(event_time) OVER () AS horizon
    FROM event_store WHERE cluster_name IS NOT NULL AND event_time IS NOT NULL
)
WHERE silent_micros > 1800000000
