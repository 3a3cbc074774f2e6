SELECT id, count(*) AS messages, sum(bytes)::BIGINT AS total_bytes, count(DISTINCT antenna_id) AS antennas,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM stored_usage ANTI JOIN user_metadata USING (id)
GROUP BY id
