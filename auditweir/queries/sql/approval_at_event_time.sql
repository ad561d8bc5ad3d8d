WITH seen AS (
    SELECT row_id, max(msg_offset) AS deciding, arg_max(msg_value IS NOT NULL, msg_offset) AS live,
        count(msg_value) > 0 AS ever_granted
    FROM stored_keys JOIN event_store USING (row_id) JOIN allowlist_changes USING (msg_key)
    WHERE subresource = 'exec' AND msg_time <= event_start
    GROUP BY row_id, msg_key
)
SELECT row_id,
    CASE WHEN bool_or(live) THEN 'approved' WHEN bool_or(ever_granted) THEN 'revoked'
        ELSE 'never_granted' END AS status,
    max(deciding) FILTER (live) AS grant_offset
FROM event_store LEFT JOIN seen USING (row_id)
WHERE subresource = 'exec' AND event_start IS NOT NULL
GROUP BY row_id
