WITH running AS (
    SELECT email, quota, date_trunc('hour', used_at) AS date, used_at,
           sum(coalesce(bytes, 0)) OVER (in_hour ORDER BY used_at)::BIGINT AS so_far,
           sum(coalesce(bytes, 0)) OVER in_hour::BIGINT AS total
    FROM paired_usage
    WINDOW in_hour AS (PARTITION BY email, quota, date_trunc('hour', used_at))
)
SELECT email, quota, date, used_at AS crossed_at, so_far AS bytes_at_crossing, total - so_far AS bytes_after
FROM running
WHERE so_far > quota
QUALIFY row_number() OVER (PARTITION BY email, quota, date ORDER BY used_at) = 1
