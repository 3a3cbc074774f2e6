SELECT antenna_id, date_trunc('hour', used_at) AS date, sum(bytes)::BIGINT AS total_bytes
FROM paired_usage
GROUP BY ALL
