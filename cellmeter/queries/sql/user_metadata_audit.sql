WITH identified AS (SELECT * FROM user_metadata WHERE id IS NOT NULL)
SELECT id, 'null_id' AS problem, count(*) AS affected_rows FROM user_metadata WHERE id IS NULL GROUP BY id
UNION ALL
SELECT id, CASE count(DISTINCT (name, email, quota)) WHEN 1 THEN 'repeated_id' ELSE 'conflicting_id' END, count(*)
FROM identified GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT id, 'shared_email', count(*) FROM identified own
WHERE EXISTS (SELECT 1 FROM identified other WHERE other.email = own.email AND other.id <> own.id) GROUP BY id
UNION ALL
SELECT id, 'null_email', count(*) FROM identified WHERE email IS NULL GROUP BY id
UNION ALL
SELECT id, 'null_quota', count(*) FROM identified WHERE quota IS NULL GROUP BY id
