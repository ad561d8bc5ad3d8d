-- The profiles that user_peer_groups clusters, without the share of all other verbs.
SELECT user_name, requests, [
    coalesce(counts[verb], 0) / requests FOR verb IN ['get', 'list', 'watch', 'create', 'update', 'patch', 'delete']
] AS shares
FROM (
    SELECT user_name, count(*) AS requests, histogram(verb) AS counts
    FROM event_store WHERE stage = 'ResponseComplete' AND user_name IS NOT NULL GROUP BY user_name
)
