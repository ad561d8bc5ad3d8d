SELECT msg_key, count(DISTINCT event_id) AS exec_requests, count(DISTINCT user_name) AS users,
    count(DISTINCT event_id) FILTER (covers = 1) AS sole_requests, max(event_time) AS last_used_at
FROM live_grants
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY row_id) AS covers FROM covered_rows WHERE subresource = 'exec')
    USING (msg_key)
GROUP BY msg_key
