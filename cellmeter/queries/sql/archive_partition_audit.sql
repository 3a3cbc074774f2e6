SELECT year, month, day, hour, count(*) AS stored_rows,
       count(DISTINCT (timestamp, id, antenna_id, bytes, app)) AS distinct_rows,
       count(*) FILTER (used_at IS NULL) AS untimed_rows,
       count(used_at) FILTER (
           (year = year(used_at) AND month = month(used_at) AND day = day(used_at) AND hour = hour(used_at)) IS NOT TRUE
       ) AS misfiled_rows
FROM dated_usage
GROUP BY year, month, day, hour
