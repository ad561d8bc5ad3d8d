SELECT row_id, (row_number() OVER (ORDER BY event_time DESC, row_id))::INTEGER AS hit_no,
    count(*) OVER () AS total_hits, event_time, user_name, event_action, outcome, request_uri
FROM event_store
WHERE event_time >= TIMESTAMPTZ '2026-03-09 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-16 00:00:00+00'
    AND resource_type IN ('pods', 'secrets')
    AND contains(translate(request_uri, 'namespc', 'NAMESPC'), '/NAMESPACES/')
    AND NOT coalesce(starts_with(user_name, 'system:node:'), false)
QUALIFY hit_no <= 500
