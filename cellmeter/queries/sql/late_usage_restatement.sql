SELECT antenna_id, date_trunc('hour', used_at) AS date, sum(bytes)::BIGINT AS total_bytes,
       CASE WHEN bool_and(archived) THEN 'kept' WHEN bool_or(archived) THEN 'updated' ELSE 'inserted' END AS change
FROM (
    SELECT antenna_id, used_at, bytes, true AS archived FROM paired_usage
    UNION ALL
    SELECT antenna_id, used_at, bytes, false FROM paired_messages
)
GROUP BY antenna_id, date
