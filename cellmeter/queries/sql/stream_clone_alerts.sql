SELECT id, date_trunc('minute', used_at) AS date, count(DISTINCT antenna_id) AS antennas,
       count(DISTINCT (topic_partition, topic_offset)) AS messages
FROM paired_messages
WHERE date + INTERVAL 1 MINUTE <= watermark
GROUP BY ALL
HAVING antennas >= 4
