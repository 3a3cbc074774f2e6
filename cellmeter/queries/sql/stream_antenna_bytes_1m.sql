SELECT antenna_id, time_bucket(INTERVAL 1 MINUTE, used_at) AS date, sum(bytes)::BIGINT AS total_bytes
FROM paired_messages
WHERE date + INTERVAL 1 MINUTE <= watermark
GROUP BY ALL
