SELECT *, CASE WHEN total_bytes > quota THEN 'fraude' WHEN total_bytes <= quota THEN ' no fraude' END AS fraude
FROM (
    SELECT email, quota, date_trunc('minute', used_at) AS date, sum(bytes)::BIGINT AS total_bytes
    FROM paired_messages
    WHERE date + INTERVAL 1 MINUTE <= watermark
    GROUP BY ALL
)
