SELECT antenna_id, error_at, topic_partition, topic_offset, timestamp, id, bytes
FROM (SELECT DISTINCT id AS antenna_id, reported_at AS error_at FROM reports WHERE metric = 'status' AND value = -1)
JOIN timed_messages USING (antenna_id)
WHERE used_at BETWEEN error_at - INTERVAL 20 MINUTE AND error_at
