SELECT e.row_id, e.user_name, count(c.row_id) AS context_requests,
    count(*) FILTER (c.outcome = 'failure') AS failed_requests,
    count(*) FILTER (c.resource_type = 'secrets') AS secret_requests,
    last(c.row_id ORDER BY c.event_start, c.row_id) FILTER (c.event_start < e.event_start) AS previous_row_id
FROM (SELECT * FROM event_store WHERE NOT approved_exec) e
LEFT JOIN (SELECT * FROM event_store WHERE stage = 'ResponseComplete' AND subresource IS DISTINCT FROM 'exec') c
    ON c.user_name = e.user_name
    AND epoch_us(c.event_start) BETWEEN epoch_us(e.event_start) - 900000000 AND epoch_us(e.event_start) + 900000000
GROUP BY ALL
