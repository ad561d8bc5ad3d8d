WITH steps AS (
    SELECT *, lag(action) OVER (PARTITION BY user_name ORDER BY event_start, row_id) AS origin,
        event_start < TIMESTAMPTZ '2026-03-16 00:00:00+00' AS trains
    FROM (
        SELECT user_name, event_start, row_id, dense_rank() OVER (ORDER BY resource_type, event_action) AS action
        FROM event_store
        WHERE stage = 'ResponseComplete' AND user_name || resource_type || event_action IS NOT NULL
            AND event_start IS NOT NULL
    )
), scored AS (
    SELECT user_name, (event_start AT TIME ZONE 'UTC')::DATE AS event_day,
        -log2((coalesce(taken, 0) + 1) / (coalesce(departures, 0) + (SELECT max(action) FROM steps))) AS surprise
    FROM steps
    LEFT JOIN (SELECT origin, action, count(*) AS taken FROM steps WHERE trains GROUP BY ALL) USING (origin, action)
    LEFT JOIN (SELECT origin, count(*) AS departures FROM steps WHERE trains GROUP BY ALL) USING (origin)
    WHERE origin IS NOT NULL AND NOT trains
)
SELECT user_name, event_day, count(*) AS transitions, avg(surprise) AS mean_surprise, max(surprise) AS max_surprise
FROM scored
GROUP BY ALL
