-- The latencies whose percentiles approx_latency_quantiles estimates.
SELECT cluster_name, verb, resource_type, list_sort(list(epoch_us(event_end) - epoch_us(event_start))) AS sorted
FROM event_store
WHERE stage = 'ResponseComplete' AND event_start <= event_end AND verb IS DISTINCT FROM 'watch'
    AND coalesce(subresource, '') NOT IN ('exec', 'attach', 'portforward')
GROUP BY ALL
