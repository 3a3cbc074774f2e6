-- Definitions that the statements in this folder share. Times are UTC without a zone.
WITH payloads AS (
    SELECT topic_partition, topic_offset, value, make_timestamp(epoch_us(received_at)) AS received_at,
           CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS payload
    FROM (SELECT *, try(decode(value)) AS text FROM usage_messages)
),
messages AS (
    SELECT topic_partition, topic_offset, received_at, value, payload,
           1 + (received_at >= '2021-02-16 06:00:00')::INT + (received_at >= '2021-02-16 12:00:00')::INT
             + (received_at >= '2021-02-16 18:00:00')::INT AS delivery,
           CASE WHEN json_type(payload, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(payload, '$.timestamp') AS BIGINT) END AS timestamp,
           json_extract_string(payload, '$.id') AS id,
           json_extract_string(payload, '$.antenna_id') AS antenna_id,
           CASE WHEN json_type(payload, '$.bytes') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(payload, '$.bytes') AS BIGINT) END AS bytes,
           json_extract_string(payload, '$.app') AS app
    FROM payloads
),
dated_messages AS (
    SELECT *, CASE WHEN timestamp BETWEEN 0 AND 253402300799 THEN make_timestamp(timestamp * 1000000) END AS used_at
    FROM messages
),
dated_usage AS (
    SELECT *, CASE WHEN timestamp BETWEEN 0 AND 253402300799 THEN make_timestamp(timestamp * 1000000) END AS used_at
    FROM stored_usage
),
timed_messages AS (SELECT * FROM dated_messages WHERE used_at IS NOT NULL),
timed_usage AS (SELECT * FROM dated_usage WHERE used_at IS NOT NULL),
paired_messages AS (
    SELECT *, max(used_at) OVER () - INTERVAL 1 MINUTE AS watermark FROM timed_messages JOIN user_metadata USING (id)
),
paired_usage AS (SELECT * FROM timed_usage JOIN user_metadata USING (id)),
account_hours AS (
    SELECT email, quota, date_trunc('hour', used_at) AS date, sum(bytes)::BIGINT AS total_bytes
    FROM paired_usage GROUP BY ALL
),
requests AS (
    SELECT * REPLACE (make_timestamp(epoch_us(valid_from)) AS valid_from) FROM user_feed WHERE id IS NOT NULL
),
latest_requests AS (
    SELECT id, name, email, quota FROM requests
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from DESC, request_id DESC) = 1
),
reports AS (SELECT *, make_timestamp(epoch_us(timestamp)) AS reported_at FROM antenna_reports),
status_instants AS (
    SELECT id, reported_at,
           CASE max(CASE value WHEN 1 THEN 0 WHEN 0 THEN 1 ELSE 2 END)
                WHEN 0 THEN 'enable' WHEN 1 THEN 'disable' ELSE 'error' END AS state
    FROM reports WHERE metric = 'status' AND id IS NOT NULL AND reported_at IS NOT NULL
    GROUP BY id, reported_at
),
handovers AS (
    SELECT id, lag(antenna_id) OVER in_order AS from_antenna, antenna_id AS to_antenna
    FROM (SELECT DISTINCT id, timestamp, antenna_id FROM timed_usage WHERE id IS NOT NULL AND antenna_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY id ORDER BY timestamp, antenna_id)
    QUALIFY from_antenna <> to_antenna AND timestamp - lag(timestamp) OVER in_order <= 600
)
