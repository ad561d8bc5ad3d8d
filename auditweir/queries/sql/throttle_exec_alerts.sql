WITH RECURSIVE execs AS (
    SELECT row_id, cluster_name, user_name, event_time, epoch_us(event_time) AS moment,
        dense_rank() OVER (ORDER BY cluster_name, user_name) AS caller
    FROM event_store WHERE NOT approved_exec AND event_time IS NOT NULL
), alerts AS (
    SELECT caller, min(moment) AS raised FROM execs GROUP BY caller
    UNION ALL
    SELECT caller, min(moment) FROM alerts JOIN execs USING (caller) WHERE moment >= raised + 3600000000 GROUP BY caller
)
SELECT first(row_id ORDER BY moment, row_id) AS row_id, cluster_name, user_name, min(event_time) AS alert_time,
    count(*) - 1 AS suppressed
FROM alerts JOIN execs USING (caller)
WHERE moment >= raised AND moment < raised + 3600000000
GROUP BY cluster_name, user_name, raised
