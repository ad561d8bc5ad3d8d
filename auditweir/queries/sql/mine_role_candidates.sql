WITH RECURSIVE held AS (
    SELECT DISTINCT user_name, resource_type || ':' || event_action AS permission
    FROM event_store WHERE authz_decision = 'allow' AND user_name IS NOT NULL AND permission IS NOT NULL
), subsets AS (
    SELECT user_name, [permission] AS members FROM held
    UNION ALL
    SELECT user_name, list_append(members, permission)
    FROM subsets JOIN held USING (user_name)
    WHERE len(members) < 4 AND permission > members[-1]
)
SELECT array_to_string(members, ',') AS permissions, len(members)::INTEGER AS set_size, count(*) AS users,
    count(*) / (SELECT count(DISTINCT user_name) FROM held) AS user_share
FROM subsets
WHERE len(members) >= 2
GROUP BY members
HAVING count(*) >= 2 AND 10 * count(*) >= (SELECT count(DISTINCT user_name) FROM held)
