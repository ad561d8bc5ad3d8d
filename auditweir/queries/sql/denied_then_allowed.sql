WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY attempt ORDER BY event_time, row_id) AS place
    FROM (
        SELECT *, (cluster_name, user_name, namespace_name, resource_type, subresource, verb) AS attempt
        FROM event_store
    )
    WHERE stage = 'ResponseComplete' AND authz_decision IN ('allow', 'forbid')
        AND user_name IS NOT NULL AND event_time IS NOT NULL
)
SELECT row_id, user_name, event_time, lag(row_id) OVER earlier AS denied_row_id,
    epoch_us(event_time) - epoch_us(lag(event_time) OVER earlier) AS gap_micros,
    place - 1 - coalesce(max(place) FILTER (authz_decision = 'allow') OVER earlier, 0) AS denials
FROM numbered
WINDOW earlier AS (PARTITION BY attempt ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY authz_decision = 'allow' AND denials > 0 AND gap_micros <= 3600000000
