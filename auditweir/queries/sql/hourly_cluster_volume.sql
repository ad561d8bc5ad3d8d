-- The counts that forecast_cluster_volume predicts.
SELECT cluster_name, time_bucket(INTERVAL 1 HOUR, event_time, 'UTC') AS hour_start, count(*) AS events
FROM event_store
WHERE cluster_name IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
