-- The audit events among them, with every leaf of their ECS documents.
SELECT *,
    coalesce(event_id, 'None') || ':' || coalesce(stage, 'None') AS row_id,
    date_trunc('millisecond', precise_time) AS event_time,
    if(contains(stage_timestamp_raw, '.'),
        strftime(precise_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'), stage_timestamp_raw) AS timestamp_text,
    stage_timestamp_raw AS event_end,
    [if(stage = 'ResponseStarted', 'start', 'end')] AS event_type,
    coalesce(nullif(subresource, ''), verb) AS event_action,
    CASE WHEN status_code IS NULL THEN 'unknown' WHEN status_code < 400 THEN 'success' ELSE 'failure' END AS outcome,
    coalesce([
        url_decode(regexp_replace(
            replace(regexp_extract(pair, '=(.*)', 1), '+', ' '), '%(C[01]|F[5-9A-F])', '%EF%BF%BD', 'gi'
        ))
        FOR pair IN string_split(
            regexp_extract(split_part(regexp_replace(request_uri, '[\t\r\n]', '', 'g'), '#', 1), '\?(.*)', 1), '&'
        )
        IF try(url_decode(split_part(pair, '=', 1))) = 'command'
    ], []) AS exec_command,
    verb AS http_method,
    'event' AS event_kind,
    'k8s.audit' AS event_dataset,
    'kubernetes' AS orchestrator_type
FROM audit_fields
WHERE kind = 'Event'
