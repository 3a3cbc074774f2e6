WITH totals AS (
    SELECT antenna_id, app, coalesce(sum(bytes), 0)::BIGINT AS total_bytes, count(DISTINCT id) AS devices
    FROM stored_usage JOIN user_metadata USING (id)
    WHERE antenna_id IS NOT NULL AND app IS NOT NULL
    GROUP BY ALL
)
SELECT antenna_id, row_number() OVER (PARTITION BY antenna_id ORDER BY total_bytes DESC, app)::INT AS place,
       app, total_bytes, devices
FROM totals
QUALIFY place <= 3
