WITH per_app AS (
    SELECT email, quota, date_trunc('hour', used_at) AS date, app, sum(bytes)::BIGINT AS app_bytes
    FROM paired_usage WHERE bytes IS NOT NULL GROUP BY ALL
)
SELECT email, quota, date, sum(app_bytes) OVER in_hour::BIGINT AS total_bytes,
       app AS top_app, app_bytes AS top_app_bytes, total_bytes - app_bytes <= quota AS sole_cause
FROM per_app
WINDOW in_hour AS (PARTITION BY email, quota, date)
QUALIFY total_bytes > quota AND row_number() OVER (in_hour ORDER BY app_bytes DESC, app NULLS LAST) = 1
