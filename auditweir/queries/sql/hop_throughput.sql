SELECT hop, metric, date_trunc('minute', scraped_at) AS minute_start,
    sum(if(reading < previous, reading, reading - previous))::BIGINT AS increase,
    count(*) FILTER (reading < previous) AS resets, count(DISTINCT shipper) AS shippers
FROM (
    SELECT *, lag(reading) OVER (PARTITION BY shipper, hop, metric ORDER BY scraped_at) AS previous
    FROM (SELECT DISTINCT * FROM hop_samples WHERE ends_with(metric, '_total') AND reading IS NOT NULL)
)
WHERE previous IS NOT NULL
GROUP BY ALL
