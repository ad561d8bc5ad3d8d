WITH addresses AS (
    SELECT source_ip,
        [try_cast(octet AS INTEGER) FOR octet IN string_split(source_ip, '.')] AS octets,
        regexp_full_match(source_ip, '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}') AND list_max(octets) < 256 AS is_v4,
        len(regexp_extract_all(source_ip, '[^:]+')) AS written,
        regexp_full_match(source_ip, '([0-9a-f]{1,4}(:[0-9a-f]{1,4})*)?(::([0-9a-f]{1,4}(:[0-9a-f]{1,4})*)?)?', 'i')
            AND if(contains(source_ip, '::'), written < 8, written = 8) AS is_v6,
        [try_cast('0x' || piece AS INTEGER) FOR piece IN
            regexp_extract_all(replace(source_ip, '::', ':' || repeat('0:', 8 - written)), '[^:]+')] AS pieces
    FROM (SELECT DISTINCT source_ip FROM event_store)
)
SELECT source_ip, user_name, count(DISTINCT event_id) AS requests,
    count(DISTINCT event_id) FILTER (outcome = 'success') AS successful_requests,
    count(DISTINCT event_id) FILTER (outcome = 'success' AND subresource = 'exec') AS successful_execs,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM event_store JOIN addresses USING (source_ip)
WHERE NOT (is_v4 AND (octets[1] IN (10, 127) OR octets[1] = 172 AND octets[2] // 16 = 1 OR octets[:2] = [192, 168]))
    AND NOT (is_v6 AND (pieces[1] >> 9 = 126 OR pieces = [0, 0, 0, 0, 0, 0, 0, 1]))
GROUP BY ALL
