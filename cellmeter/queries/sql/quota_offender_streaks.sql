WITH marked AS (
    SELECT *, lag(date) OVER (PARTITION BY email, quota ORDER BY date) IS DISTINCT FROM date - INTERVAL 1 HOUR AS opens
    FROM account_hours WHERE total_bytes > quota
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY email, quota ORDER BY date) AS streak FROM marked)
SELECT email, quota, min(date) AS first_hour, max(date) AS last_hour, count(*) AS hours,
       sum(total_bytes - quota)::BIGINT AS excess_bytes
FROM numbered
GROUP BY email, quota, streak
HAVING count(*) >= 2
