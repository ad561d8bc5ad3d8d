SELECT DISTINCT log_file, line_no, precise_time AS record_time, epoch_us(precise_time) / 1e6 AS epoch_seconds,
    event_id AS audit_id, stage_timestamp_raw AS stage_timestamp
FROM audit_fields
WHERE hop = 'audit_log'
