SELECT antenna_id, time_bucket(INTERVAL 5 MINUTE, used_at) - to_minutes(back) AS date,
       count(*) AS messages, sum(bytes)::BIGINT AS total_bytes
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM paired_messages)
WHERE date + INTERVAL 15 MINUTE <= watermark
GROUP BY ALL
