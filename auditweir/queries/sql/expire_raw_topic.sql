SELECT msg_partition,
    count(*) FILTER (NOT kept) AS expired_records,
    count(*) FILTER (kept) AS kept_records,
    coalesce(sum(strlen(msg_value)) FILTER (kept), 0)::BIGINT AS kept_bytes,
    min(msg_offset) FILTER (kept) AS earliest_offset,
    min(msg_time) FILTER (kept) AS earliest_time
FROM (SELECT *, msg_time >= max(msg_time) OVER () - INTERVAL 168 HOURS AS kept FROM raw_topic)
GROUP BY msg_partition
