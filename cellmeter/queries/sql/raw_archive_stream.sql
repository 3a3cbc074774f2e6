SELECT timestamp, id, antenna_id, bytes, app,
       year(used_at)::INT AS year, month(used_at)::INT AS month, day(used_at)::INT AS day, hour(used_at)::INT AS hour
FROM dated_messages
