SELECT cluster_name, (msg_time AT TIME ZONE 'UTC')::DATE AS ingest_day, count(*) AS events,
    count(*) FILTER (lag < 0) AS early_events, count(*) FILTER (lag > 60000000) AS late_events,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS p50_micros,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_micros,
    max(lag) AS max_micros
FROM (SELECT *, epoch_us(msg_time) - epoch_us(precise_time) AS lag FROM raw_events WHERE precise_time IS NOT NULL)
GROUP BY ALL
