WITH antenna_hours AS (
    SELECT antenna_id, date_trunc('hour', used_at) AS date,
           coalesce(sum(bytes), 0)::BIGINT AS total_bytes
    FROM paired_usage WHERE antenna_id IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER day_before AS baseline_hours, avg(total_bytes) OVER day_before AS baseline_bytes
FROM antenna_hours
WINDOW day_before AS (
    PARTITION BY antenna_id ORDER BY date RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
QUALIFY baseline_hours >= 6 AND baseline_bytes > 0
    AND total_bytes::HUGEINT * baseline_hours > 5 * sum(total_bytes) OVER day_before
