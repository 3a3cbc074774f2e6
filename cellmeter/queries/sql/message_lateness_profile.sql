WITH delays AS (
    SELECT date_trunc('hour', received_at) AS date,
           epoch(date_trunc('second', received_at))::BIGINT - timestamp AS delay
    FROM timed_messages
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY date ORDER BY delay) AS not_above, count(*) OVER (PARTITION BY date) AS total
    FROM delays
)
SELECT date, count(*) AS messages, count(*) FILTER (delay < 0) AS ahead, count(*) FILTER (delay > 60) AS over_minute,
       min(delay) FILTER (not_above * 100 >= total * 50) AS delay_p50,
       min(delay) FILTER (not_above * 100 >= total * 99) AS delay_p99,
       max(delay) AS delay_max
FROM ranked
GROUP BY date
