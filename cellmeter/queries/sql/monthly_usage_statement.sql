SELECT email, quota, date_trunc('month', date)::DATE AS usage_month,
       sum(bytes)::BIGINT AS total_bytes, count(*) AS active_hours, max(bytes) AS peak_bytes,
       CASE WHEN quota IS NOT NULL THEN count(*) FILTER (bytes > quota) END AS hours_over,
       CASE WHEN quota IS NOT NULL THEN sum(greatest(bytes::HUGEINT - quota, 0))::BIGINT END AS excess_bytes
FROM (SELECT email, quota, date, coalesce(total_bytes, 0) AS bytes FROM account_hours)
GROUP BY email, quota, usage_month
