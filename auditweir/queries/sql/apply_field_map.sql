SELECT msg_partition, msg_offset, source_path, ecs_path,
    CASE WHEN json_type(found) = 'VARCHAR' THEN 'string'
        WHEN json_type(found) IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(json_type(found))
        ELSE 'number' END AS value_type,
    if(value_type IN ('string', 'boolean'), found ->> '$', NULL) AS text_value,
    if(value_type = 'number', try_cast(found AS DOUBLE), NULL) AS number_value,
    if(value_type = 'array', json_array_length(found)::INTEGER, NULL) AS element_count
FROM (
    SELECT *, json_extract(doc, '$."' || replace(source_path, '.', '"."') || '"') AS found
    FROM raw_events JOIN field_map ON ecs_path IS NOT NULL
)
WHERE json_type(found) != 'NULL'
