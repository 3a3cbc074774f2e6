SELECT grouping(usage_day) = 0 AS by_day, grouping(app) = 0 AS by_app, grouping(antenna_id) = 0 AS by_antenna,
       usage_day, app, antenna_id,
       count(*) AS messages, count(DISTINCT id) AS devices, sum(bytes)::BIGINT AS total_bytes
FROM (SELECT *, used_at::DATE AS usage_day FROM paired_usage)
GROUP BY CUBE (usage_day, app, antenna_id)
HAVING count(*) > 0
