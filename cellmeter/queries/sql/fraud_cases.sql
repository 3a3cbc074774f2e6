WITH RECURSIVE claims AS (
    SELECT id, email FROM user_metadata WHERE id IS NOT NULL UNION SELECT id, email FROM requests
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM claims a JOIN claims b USING (email) WHERE email <> ''),
reachable (id, other) AS (
    SELECT DISTINCT id, id FROM claims
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
),
accounts AS (SELECT id, min(other) AS account_id, count(*) AS account_size FROM reachable GROUP BY id),
addresses AS (SELECT DISTINCT email, account_id, account_size FROM claims JOIN accounts USING (id) WHERE email <> ''),
suspect_minutes AS (
    SELECT id, date_trunc('minute', used_at) AS date
    FROM timed_usage WHERE id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT antenna_id) >= 4
),
signals AS (
    SELECT account_id, account_size, total_bytes - quota AS excess, NULL::VARCHAR AS cloned_id, date
    FROM account_hours JOIN addresses USING (email) WHERE total_bytes > quota
    UNION ALL
    SELECT coalesce(account_id, id), coalesce(account_size, 1), NULL, id, date
    FROM suspect_minutes LEFT JOIN accounts USING (id)
)
SELECT account_id, account_size, count(excess) AS breaches, coalesce(sum(excess), 0)::BIGINT AS excess_bytes,
       count(DISTINCT cloned_id) AS cloned_devices, max(date) AS last_signal_at
FROM signals
GROUP BY account_id, account_size
