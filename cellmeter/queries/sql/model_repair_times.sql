WITH changes AS (
    SELECT * FROM status_instants QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY reported_at)
),
faults AS (
    SELECT id, date_diff('second', reported_at, lead(reported_at) OVER (PARTITION BY id ORDER BY reported_at)) AS lasted
    FROM changes QUALIFY state = 'error'
)
SELECT model, version, count(*) AS faults, count(*) - count(lasted) AS open_faults,
       avg(lasted) AS mean_repair_seconds, max(lasted) AS max_repair_seconds
FROM faults JOIN (SELECT DISTINCT id, model, version FROM antenna_metadata) USING (id)
GROUP BY model, version
