-- Log lines and raw records alike, with `doc` set where the text is valid JSON.
SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS doc
FROM (
    SELECT 'raw_topic' AS hop, msg_partition, msg_offset, msg_time, msg_value FROM raw_topic
    UNION ALL BY NAME
    SELECT 'audit_log' AS hop, log_file, line_no, line_text AS msg_value FROM audit_log
)
