SELECT user_name, source_ip,
    user_name IN (SELECT user_name FROM event_store WHERE user_name IS NOT NULL) AS known_user,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ecs_documents ANTI JOIN event_store USING (user_name, source_ip)
WHERE user_name IS NOT NULL AND source_ip IS NOT NULL
GROUP BY user_name, source_ip
