WITH RECURSIVE failing AS (
    SELECT DISTINCT date_trunc('hour', reported_at) AS date, id FROM reports
    WHERE metric = 'status' AND value = -1 AND id IS NOT NULL AND reported_at IS NOT NULL
),
neighbours (id, other) AS (
    SELECT from_antenna, to_antenna FROM handovers UNION SELECT to_antenna, from_antenna FROM handovers
),
reachable (date, id, other) AS (
    SELECT date, id, id FROM failing
    UNION
    SELECT r.date, r.id, n.other
    FROM reachable r JOIN neighbours n ON n.id = r.other JOIN failing f ON f.date = r.date AND f.id = n.other
)
SELECT date, id AS antenna_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY date, id
