SELECT year, month, day, hour, count(*) AS archived_rows, sum(bytes)::BIGINT AS total_bytes,
       count(DISTINCT id) AS devices, count(DISTINCT app) AS apps,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM stored_usage
GROUP BY ALL
