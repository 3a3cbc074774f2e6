WITH heard AS (SELECT DISTINCT id, reported_at FROM reports WHERE id IS NOT NULL AND reported_at IS NOT NULL)
SELECT id, reported_at AS last_heard, lead(reported_at) OVER (PARTITION BY id ORDER BY reported_at) AS next_heard
FROM heard
QUALIFY coalesce(next_heard, max(reported_at) OVER ()) > reported_at + INTERVAL 1 HOUR
UNION ALL
SELECT DISTINCT id, NULL, NULL FROM antenna_metadata ANTI JOIN heard USING (id) WHERE id IS NOT NULL
