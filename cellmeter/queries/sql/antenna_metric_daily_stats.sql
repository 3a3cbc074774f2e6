SELECT id, metric, reported_at::DATE AS report_day,
       count(value) AS readings, min(value) AS min_value, avg(value) AS avg_value, max(value) AS max_value
FROM reports
WHERE id IS NOT NULL AND reported_at IS NOT NULL AND metric <> 'status'
GROUP BY ALL
