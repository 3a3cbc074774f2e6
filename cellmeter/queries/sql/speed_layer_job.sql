WITH by_five AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, used_at) AS date FROM paired_messages
    WHERE date + INTERVAL 5 MINUTE <= watermark
),
by_one AS (
    SELECT *, date_trunc('minute', used_at) AS date FROM paired_messages
    WHERE date + INTERVAL 1 MINUTE <= watermark
),
totals (metric, name, quota, date, total_bytes) AS (
    SELECT 'app_sum', app, NULL::BIGINT, date, sum(bytes)::BIGINT FROM by_five GROUP BY app, date
    UNION ALL
    SELECT 'antenna_sum', antenna_id, NULL, date, sum(bytes)::BIGINT FROM by_one GROUP BY antenna_id, date
    UNION ALL
    SELECT 'email_sum', email, NULL, date, sum(bytes)::BIGINT FROM by_one GROUP BY email, date
    UNION ALL
    SELECT 'user_quotes', email, quota, date, sum(bytes)::BIGINT FROM by_one GROUP BY email, quota, date
)
SELECT *, CASE WHEN total_bytes > quota THEN 'fraude' WHEN total_bytes <= quota THEN ' no fraude' END AS fraude
FROM totals
