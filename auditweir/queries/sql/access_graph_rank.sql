WITH RECURSIVE edges AS (
    SELECT DISTINCT 'u' || user_name AS a, 'n' || namespace_name AS b
    FROM event_store WHERE outcome = 'success' AND user_name IS NOT NULL AND namespace_name IS NOT NULL
), links AS (
    SELECT *, count(DISTINCT a) OVER () AS nodes FROM (SELECT a, b FROM edges UNION ALL SELECT b, a FROM edges)
), scores AS (
    SELECT a AS node, count(*) AS degree, 1 / any_value(nodes) AS score, 0 AS step FROM links GROUP BY a
    UNION ALL
    SELECT b, count(*), 0.15::DOUBLE / any_value(nodes) + 0.85::DOUBLE * sum(score / degree), step + 1
    FROM scores JOIN links ON a = node
    WHERE step < 20
    GROUP BY b, step
)
SELECT if(node[1] = 'u', 'user', 'namespace') AS node_kind, substr(node, 2) AS node_name, degree, score
FROM scores
WHERE step = 20
