SELECT row_id, coalesce(r.copies, 0) AS raw_copies, coalesce(e.copies, 0) AS ecs_copies,
    row_id IN (SELECT row_id FROM event_store) AS in_store,
    CASE WHEN row_id IN (SELECT row_id FROM event_store) THEN 'store' WHEN e.copies > 0 THEN 'ecs'
        ELSE 'raw' END AS furthest_hop,
    epoch_us(e.earliest) - epoch_us(r.earliest) AS transform_micros
FROM (SELECT row_id, count(*) AS copies, min(msg_time) AS earliest FROM raw_events GROUP BY row_id) r
FULL JOIN (SELECT row_id, count(*) AS copies, min(msg_time) AS earliest FROM ecs_documents GROUP BY row_id) e
    USING (row_id)
