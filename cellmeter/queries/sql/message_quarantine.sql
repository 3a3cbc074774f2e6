SELECT topic_partition, topic_offset,
       CASE WHEN payload IS NULL THEN 'unreadable'
            WHEN used_at IS NULL THEN 'bad_timestamp'
            WHEN id IS NULL THEN 'no_id'
            WHEN bytes IS NULL THEN 'no_bytes' END AS reason,
       octet_length(value) AS payload_size
FROM dated_messages
WHERE reason IS NOT NULL
