WITH totals AS (
    SELECT app, timestamp // 300 AS step, coalesce(sum(bytes), 0)::BIGINT AS total_bytes FROM paired_usage GROUP BY ALL
)
SELECT app, make_timestamp(step * 300000000) AS date, total_bytes,
       total_bytes - coalesce(sum(total_bytes) OVER (in_time RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0)::BIGINT
           AS change_bytes,
       sum(total_bytes) OVER (in_time RANGE 11 PRECEDING)::BIGINT AS hour_bytes,
       total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY step), 0) AS share
FROM totals
WINDOW in_time AS (PARTITION BY app ORDER BY step)
