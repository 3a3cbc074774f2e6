WITH steps AS (
    SELECT *, topic_offset - lag(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset) - 1 AS skipped
    FROM payloads
)
SELECT topic_partition, count(*) AS records, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, max(received_at) AS last_received_at,
       count(*) / sum(count(*)) OVER () AS share
FROM steps
GROUP BY topic_partition
