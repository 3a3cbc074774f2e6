SELECT date_trunc('hour', reported_at) AS date, id,
       100 * count(*) FILTER (value = 1) / count(*) AS enable,
       100 * count(*) FILTER (value = 0) / count(*) AS disable,
       100 * count(*) FILTER (value IS NULL OR value NOT IN (0, 1)) / count(*) AS error
FROM reports
WHERE metric = 'status' AND reported_at IS NOT NULL
GROUP BY date, id
