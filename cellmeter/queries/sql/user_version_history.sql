WITH counted AS (
    SELECT * FROM requests QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY request_id DESC) = 1
),
opening AS (
    SELECT * FROM counted
    QUALIFY (name, email, quota) IS DISTINCT FROM lag((name, email, quota)) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, name, email, quota
FROM opening
