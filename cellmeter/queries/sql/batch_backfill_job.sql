WITH counted AS (
    SELECT *, date_trunc('hour', used_at) AS date FROM paired_usage
),
totals (metric, name, quota, date, total_bytes) AS (
    SELECT 'app_1h_sum', app, NULL::BIGINT, date, sum(bytes)::BIGINT FROM counted GROUP BY app, date
    UNION ALL
    SELECT 'antenna_1h_sum', antenna_id, NULL, date, sum(bytes)::BIGINT FROM counted GROUP BY antenna_id, date
    UNION ALL
    SELECT 'email_1h_sum', email, NULL, date, sum(bytes)::BIGINT FROM counted GROUP BY email, date
    UNION ALL
    SELECT 'userQuotes_1h', email, quota, date, sum(bytes)::BIGINT FROM counted GROUP BY email, quota, date
)
SELECT *, CASE WHEN total_bytes > quota THEN 'fraude' WHEN total_bytes <= quota THEN ' no fraude' END AS fraude
FROM totals
