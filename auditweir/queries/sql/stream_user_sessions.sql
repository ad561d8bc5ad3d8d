WITH marked AS (
    SELECT *,
        event_time > lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time) + INTERVAL 30 MINUTES
            AS opens
    FROM event_store WHERE user_name IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_name, min(event_time) AS session_start, max(event_time) AS last_event_at, count(*) AS events,
    count(*) FILTER (outcome = 'failure') AS failures, count(*) FILTER (subresource = 'exec') AS exec_events
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY event_time) AS session_no FROM marked)
GROUP BY user_name, session_no
