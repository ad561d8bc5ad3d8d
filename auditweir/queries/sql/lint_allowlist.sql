SELECT msg_offset, msg_time, msg_key, unnest(list_distinct([
    if(NOT json_valid(msg_value), 'malformed_value', NULL),
    if(json_type(doc) != 'OBJECT', 'not_an_object', NULL),
    if(json_type(doc) = 'OBJECT' AND json_type(doc, '$.approved_by') IS DISTINCT FROM 'VARCHAR', 'no_approver', NULL),
    if(msg_key NOT LIKE '_%:%_', 'incomplete_key', NULL),
    if(msg_key LIKE ' %' OR msg_key LIKE '% ', 'padded_key', NULL),
    if(is_idle, 'idle_tombstone', NULL),
    if(is_idle AND lookalike_is_live, 'missed_revocation', NULL)
])) AS problem
FROM (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS doc,
        msg_value IS NULL AND NOT coalesce((
            SELECT arg_max(c.msg_value IS NOT NULL, c.msg_offset) FROM allowlist_changes c
            WHERE c.msg_key = r.msg_key AND c.msg_offset < r.msg_offset
        ), false) AS is_idle,
        EXISTS (
            SELECT * FROM live_grants g
            WHERE lower(trim(g.msg_key, ' ')) = lower(trim(r.msg_key, ' ')) AND g.msg_offset < r.msg_offset
        ) AS lookalike_is_live
    FROM allowlist_topic r
)
