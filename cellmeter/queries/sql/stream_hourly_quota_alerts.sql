SELECT email, quota, date_trunc('hour', used_at) AS date, sum(bytes)::BIGINT AS total_bytes
FROM paired_messages
GROUP BY email, quota, date
HAVING total_bytes > quota
