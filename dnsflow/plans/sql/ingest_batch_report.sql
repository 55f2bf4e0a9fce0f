WITH statuses AS (
    SELECT 'resolver_lines' AS topic, ingest_time, status FROM resolver_checked
    UNION ALL
    SELECT 'keyed_records', ingest_time, status FROM keyed_checked
    UNION ALL
    SELECT 'shipper_records', ingest_time, status FROM shipper_checked
    UNION ALL
    SELECT 'wrapped_records', ingest_time, envelope_status FROM wrapped_unwrapped WHERE envelope_status <> 'ok'
    UNION ALL
    SELECT 'wrapped_records', ingest_time, status FROM wrapped_checked
)
SELECT epoch_us(ingest_time) // 1000000 AS batch_id, topic, status, count(*) AS n FROM statuses GROUP BY 1, 2, 3
