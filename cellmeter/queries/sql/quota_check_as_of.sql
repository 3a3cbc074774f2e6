WITH periods AS (
    SELECT *, lead(valid_from, 1, 'infinity') OVER (PARTITION BY id ORDER BY valid_from, request_id) AS valid_to
    FROM requests
),
judged AS (
    SELECT email, quota, used_at, bytes
    FROM timed_usage u JOIN periods p ON p.id = u.id AND used_at >= valid_from AND used_at < valid_to
    UNION ALL
    SELECT email, quota, used_at, bytes
    FROM paired_usage u WHERE NOT EXISTS (SELECT 1 FROM requests r WHERE r.id = u.id AND valid_from <= used_at)
),
totals AS (
    SELECT email, quota, date_trunc('hour', used_at) AS date, sum(bytes)::BIGINT AS total_bytes FROM judged GROUP BY ALL
)
SELECT *, CASE WHEN total_bytes > quota THEN 'fraude' WHEN total_bytes <= quota THEN ' no fraude' END AS fraude
FROM totals
