WITH RECURSIVE members AS (
    SELECT msg_partition, msg_offset, NULL::VARCHAR AS field_path, doc AS content FROM raw_events
    UNION ALL
    SELECT msg_partition, msg_offset, concat_ws('.', field_path, entry.key), entry.value
    FROM (
        SELECT *, unnest(map_entries(try_cast(content AS MAP(VARCHAR, JSON)))) AS entry
        FROM members WHERE json_type(content) = 'OBJECT'
    )
), typed AS (
    SELECT *, CASE WHEN content IS NULL THEN 'null' WHEN json_type(content) = 'VARCHAR' THEN 'string'
        WHEN json_type(content) IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(json_type(content))
        ELSE 'number' END AS json_type
    FROM members WHERE field_path IS NOT NULL
)
SELECT field_path, json_type, count(DISTINCT (msg_partition, msg_offset)) AS events,
    count(DISTINCT (msg_partition, msg_offset)) / (SELECT count(*) FROM raw_events) AS event_share,
    count(*) FILTER (json_type != 'null') OVER (PARTITION BY field_path) > 1 AS conflicting
FROM typed
GROUP BY field_path, json_type
