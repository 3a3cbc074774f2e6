WITH per_minute AS (
    SELECT id, date_trunc('minute', used_at) AS minute_start, count(DISTINCT antenna_id) AS antennas
    FROM timed_usage WHERE id IS NOT NULL AND antenna_id IS NOT NULL GROUP BY ALL
)
SELECT id, count(*) FILTER (antennas >= 4) AS suspect_minutes, count(*) AS active_minutes,
       max(antennas) AS max_antennas,
       min(minute_start) FILTER (antennas >= 4) AS first_minute,
       max(minute_start) FILTER (antennas >= 4) AS last_minute
FROM per_minute
GROUP BY id
HAVING max(antennas) >= 4
