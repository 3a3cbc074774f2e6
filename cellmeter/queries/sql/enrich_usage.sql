SELECT timestamp, id, antenna_id, bytes, app, year, month, day, hour, name, email, quota
FROM stored_usage JOIN user_metadata USING (id)
