SELECT shipper, hop, min(scraped_at) AS down_from, max(scraped_at) FILTER (reading = 0) AS last_down_at,
    count(*) FILTER (reading = 0) AS failed_scrapes, max(scraped_at) FILTER (reading != 0) AS recovered_at,
    epoch_us(recovered_at) - epoch_us(down_from) AS down_micros
FROM (
    SELECT *, count(*) FILTER (reading != 0) OVER (PARTITION BY shipper, hop ORDER BY scraped_at DESC) AS run
    FROM (SELECT DISTINCT * FROM hop_samples WHERE metric = 'up' AND reading IS NOT NULL)
)
GROUP BY shipper, hop, run
HAVING failed_scrapes > 0
