WITH ranked AS (
    SELECT *, count(*) OVER (account ORDER BY total_bytes) AS covered, count(*) OVER account AS hours
    FROM account_hours WHERE total_bytes IS NOT NULL
    WINDOW account AS (PARTITION BY email, quota)
),
sized AS (
    SELECT email, quota, count(*) AS active_hours, count(*) FILTER (total_bytes > quota) AS hours_over,
           greatest(min(total_bytes) FILTER (covered * 100 >= hours * 95), 0) AS recommended_quota
    FROM ranked GROUP BY email, quota
)
SELECT *, CASE WHEN quota IS NULL THEN 'set'
               WHEN quota < recommended_quota THEN 'raise'
               WHEN quota > 2 * recommended_quota::HUGEINT THEN 'lower' ELSE 'keep' END AS advice
FROM sized
