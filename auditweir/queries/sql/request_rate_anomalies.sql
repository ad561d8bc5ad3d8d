WITH hours AS (
    SELECT user_name, time_bucket(INTERVAL 1 HOUR, event_time, 'UTC') AS hour_start, count(*) AS requests
    FROM event_store WHERE stage = 'ResponseComplete' AND user_name IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), baselines AS (
    SELECT user_name, median(requests::DOUBLE) AS median_requests, mad(requests::DOUBLE) AS mad
    FROM hours GROUP BY user_name HAVING count(*) >= 8
)
SELECT *, (requests - median_requests) / greatest(mad, 1) AS score
FROM hours JOIN baselines USING (user_name)
WHERE score >= 6
