SELECT app, time_bucket(INTERVAL 5 MINUTE, used_at) AS date, sum(bytes)::BIGINT AS total_bytes
FROM paired_messages
WHERE date + INTERVAL 5 MINUTE <= watermark
GROUP BY ALL
