WITH marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY reported_at) AS opens
    FROM status_instants
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY reported_at) AS period FROM marked),
periods AS (
    SELECT id, state, min(reported_at) AS started_at, count(*) AS instants FROM numbered GROUP BY id, state, period
)
SELECT id, started_at, lead(started_at) OVER (PARTITION BY id ORDER BY started_at) AS ended_at, state, instants
FROM periods
QUALIFY state <> 'enable'
