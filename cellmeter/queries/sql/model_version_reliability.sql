SELECT model, version, count(DISTINCT id) AS antennas, count(DISTINCT id) FILTER (value = -1) AS failing_antennas,
       count(metric) AS reports, count(*) FILTER (value = -1) AS error_reports,
       100 * count(*) FILTER (value = -1) / nullif(count(metric), 0) AS error_percent
FROM (SELECT DISTINCT id, model, version FROM antenna_metadata WHERE id IS NOT NULL)
LEFT JOIN (SELECT * FROM antenna_reports WHERE metric = 'status') USING (id)
GROUP BY model, version
