WITH totals AS (
    SELECT used_at::DATE AS usage_day, email, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
    FROM paired_usage GROUP BY ALL
),
shares AS (SELECT *, total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY usage_day), 0) AS share FROM totals)
SELECT usage_day, row_number() OVER (PARTITION BY usage_day ORDER BY total_bytes DESC, email)::INT AS place,
       email, total_bytes, share
FROM shares
WHERE email IS NOT NULL
QUALIFY place <= 10
