WITH antenna_hours AS (
    SELECT antenna_id, date_trunc('hour', used_at) AS date,
           coalesce(sum(bytes), 0)::BIGINT AS total_bytes, count(DISTINCT id) AS devices
    FROM paired_usage WHERE antenna_id IS NOT NULL GROUP BY ALL
)
SELECT antenna_id, date::DATE AS usage_day, date AS busy_hour, total_bytes AS busy_bytes, devices AS busy_devices,
       sum(total_bytes) OVER in_day::BIGINT AS day_bytes, count(*) OVER in_day AS active_hours
FROM antenna_hours
WINDOW in_day AS (PARTITION BY antenna_id, date::DATE)
QUALIFY row_number() OVER (in_day ORDER BY total_bytes DESC, date) = 1
