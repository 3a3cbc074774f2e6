SELECT app, date_trunc('hour', used_at) AS date, layer, sum(bytes)::BIGINT AS total_bytes
FROM (
    SELECT app, used_at, bytes, 'batch' AS layer FROM paired_usage WHERE used_at < '2021-02-16'
    UNION ALL
    SELECT app, used_at, bytes, 'speed' FROM paired_messages
    WHERE used_at >= '2021-02-16' AND time_bucket(INTERVAL 5 MINUTE, used_at) + INTERVAL 5 MINUTE <= watermark
)
GROUP BY ALL
