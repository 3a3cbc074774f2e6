SELECT timestamp, id, antenna_id, bytes, app, year, month, day, hour
FROM stored_usage
WHERE year = 2021 AND month = 2 AND day = 12 AND hour = 20
