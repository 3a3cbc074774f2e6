SELECT id, name, email, quota, 'kept' AS change FROM user_metadata ANTI JOIN latest_requests USING (id)
UNION ALL
SELECT id, name, email, quota, 'updated' FROM latest_requests SEMI JOIN user_metadata USING (id)
UNION ALL
SELECT id, name, email, quota, 'inserted' FROM latest_requests ANTI JOIN user_metadata USING (id)
