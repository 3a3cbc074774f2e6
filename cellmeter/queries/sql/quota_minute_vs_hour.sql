WITH per_minute AS (
    SELECT email, quota, date_trunc('minute', used_at) AS minute_start, sum(bytes) AS bytes
    FROM paired_usage WHERE bytes IS NOT NULL GROUP BY ALL
),
per_hour AS (
    SELECT email, quota, date_trunc('hour', minute_start) AS date,
           sum(bytes)::BIGINT AS total_bytes, count(*) FILTER (bytes > quota) AS minutes_over
    FROM per_minute GROUP BY ALL
)
SELECT *, CASE WHEN minutes_over = 0 THEN 'hour' WHEN total_bytes > quota THEN 'both' ELSE 'minute' END AS caught_by
FROM per_hour
WHERE total_bytes > quota OR minutes_over > 0
