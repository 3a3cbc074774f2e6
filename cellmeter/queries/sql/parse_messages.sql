SELECT topic_partition, topic_offset, timestamp, id, antenna_id, bytes, app FROM messages
