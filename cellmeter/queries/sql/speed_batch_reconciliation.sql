WITH marked AS (
    SELECT used_at, bytes, timestamp // 60 * 60 + 120 AS closes_at, max(timestamp) OVER () AS latest,
           (SELECT max(timestamp) FROM paired_messages earlier WHERE earlier.delivery < own.delivery) AS latest_before
    FROM paired_messages own
),
judged AS (
    SELECT *, CASE WHEN closes_at <= latest_before THEN 'late'
                   WHEN closes_at <= latest THEN 'published' ELSE 'open' END AS fate
    FROM marked
)
SELECT date_trunc('hour', used_at) AS date,
       coalesce(sum(bytes), 0)::BIGINT AS batch_bytes,
       coalesce(sum(bytes) FILTER (fate = 'published'), 0)::BIGINT AS speed_bytes,
       coalesce(sum(bytes) FILTER (fate = 'late'), 0)::BIGINT AS late_bytes,
       coalesce(sum(bytes) FILTER (fate = 'open'), 0)::BIGINT AS open_bytes
FROM judged
GROUP BY date
