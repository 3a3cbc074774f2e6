WITH counted AS (
    SELECT used_at, coalesce(bytes, 0) AS bytes, (SELECT count(*) FROM user_metadata u WHERE u.id = t.id) AS matches
    FROM timed_usage t
)
SELECT date_trunc('hour', used_at) AS date, count(*) AS stored_rows, sum(bytes)::BIGINT AS stored_bytes,
       count(*) FILTER (matches = 0) AS unmatched_rows,
       sum(CASE WHEN matches = 0 THEN bytes ELSE 0 END)::BIGINT AS unmatched_bytes,
       sum(bytes * greatest(matches - 1, 0))::BIGINT AS surplus_bytes,
       sum(bytes * matches)::BIGINT AS joined_bytes
FROM counted
GROUP BY date
