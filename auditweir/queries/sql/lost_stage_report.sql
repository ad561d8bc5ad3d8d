SELECT cluster_name, (arrived AT TIME ZONE 'UTC')::DATE AS event_day, count(*) AS requests,
    count(*) FILTER (starts = 0) AS without_start, count(*) FILTER (ends = 0) AS without_end,
    without_start / nullif(requests - without_end, 0) AS loss_share
FROM (
    SELECT cluster_name, min(event_start) AS arrived, count(*) FILTER (stage = 'ResponseStarted') AS starts,
        count(*) FILTER (stage IN ('ResponseComplete', 'Panic')) AS ends
    FROM event_store
    WHERE (verb = 'watch' OR subresource IN ('exec', 'attach', 'portforward')) AND outcome = 'success'
        AND stage IN ('ResponseStarted', 'ResponseComplete', 'Panic') AND event_id IS NOT NULL
    GROUP BY cluster_name, event_id
)
GROUP BY cluster_name, event_day
