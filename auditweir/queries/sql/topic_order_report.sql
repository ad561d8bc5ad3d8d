SELECT msg_partition, count(*) AS records, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - records AS skipped_offsets, count(behind) AS timed_events,
    count(*) FILTER (behind > 60000000) AS behind_minute, count(*) FILTER (behind > 3600000000) AS behind_hour,
    max(behind) AS max_behind_micros
FROM (
    SELECT *, max(moment) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - moment AS behind
    FROM (SELECT *, if(kind = 'Event', epoch_us(precise_time), NULL) AS moment FROM audit_fields)
    WHERE hop = 'raw_topic'
)
GROUP BY msg_partition
