SELECT antenna_id, coalesce(s.state, 'unknown') AS state,
       count(*) AS messages, count(DISTINCT u.id) AS devices, sum(bytes)::BIGINT AS total_bytes
FROM (SELECT * FROM timed_usage WHERE antenna_id IS NOT NULL) u
ASOF LEFT JOIN status_instants s ON s.id = u.antenna_id AND u.used_at >= s.reported_at
GROUP BY ALL
