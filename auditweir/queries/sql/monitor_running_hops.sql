SELECT 'ship' AS hop, count(*) AS records_read, count(*) FILTER (doc IS NULL) AS malformed,
    count(doc) FILTER (kind IS DISTINCT FROM 'Event') AS non_events, count(*) AS records_written,
    count(DISTINCT (log_file, line_no)) AS target_rows
FROM audit_fields WHERE audit_fields.hop = 'audit_log'
UNION ALL
SELECT 'transform', count(*), count(*) FILTER (doc IS NULL), count(doc) FILTER (kind IS DISTINCT FROM 'Event'),
    count(*) FILTER (kind = 'Event'), count(*) FILTER (kind = 'Event')
FROM audit_fields WHERE hop = 'raw_topic'
UNION ALL
SELECT 'load', count(*), count(*) FILTER (doc IS NULL), count(doc) FILTER (row_id IS NULL),
    count(row_id), count(DISTINCT row_id)
FROM ecs_fields
