WITH RECURSIVE uses AS (
    SELECT * FROM (SELECT DISTINCT user_name, source_ip FROM event_store WHERE user_name IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY source_ip) <= 10
), linked AS (
    SELECT DISTINCT user_name, user_name AS other FROM event_store WHERE user_name IS NOT NULL
    UNION
    SELECT linked.user_name, b.user_name
    FROM linked JOIN uses a ON a.user_name = linked.other JOIN uses b ON b.source_ip = a.source_ip
)
SELECT user_name, min(other) AS component, count(*) AS component_size FROM linked GROUP BY user_name
