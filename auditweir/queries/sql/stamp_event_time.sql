SELECT log_file, line_no, msg_value AS line_text, precise_time AS record_time,
    epoch_us(precise_time) / 1e6 AS epoch_seconds
FROM audit_fields
WHERE hop = 'audit_log'
