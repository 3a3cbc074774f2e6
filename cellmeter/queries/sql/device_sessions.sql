WITH marked AS (
    SELECT *, (timestamp - lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) <= 600) IS NOT TRUE AS opens
    FROM timed_usage WHERE id IS NOT NULL
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY timestamp) AS session FROM marked)
SELECT id, min(used_at) AS started_at, max(used_at) AS ended_at,
       count(*) AS messages, count(DISTINCT antenna_id) AS antennas, sum(bytes)::BIGINT AS total_bytes
FROM numbered
GROUP BY id, session
