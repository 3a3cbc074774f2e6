WITH RECURSIVE claims AS (
    SELECT id, email FROM user_metadata WHERE id IS NOT NULL UNION SELECT id, email FROM requests
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM claims a JOIN claims b USING (email) WHERE email <> ''),
reachable (id, other) AS (
    SELECT DISTINCT id, id FROM claims
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT id, min(other) AS account_id, count(*) AS account_size FROM reachable GROUP BY id
