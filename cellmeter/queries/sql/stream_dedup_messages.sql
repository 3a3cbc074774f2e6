SELECT DISTINCT timestamp, id, antenna_id, bytes, app FROM timed_messages
