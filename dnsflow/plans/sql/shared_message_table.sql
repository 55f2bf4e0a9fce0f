WITH writes AS (
    SELECT row_key, message, ingest_time, src_partition, src_offset FROM keyed_checked WHERE status = 'ok'
    UNION ALL
    SELECT row_key, message, ingest_time, src_partition, src_offset FROM shipper_ok
)
SELECT row_key, arg_max(message, (ingest_time, src_partition, src_offset)) AS message
FROM writes
GROUP BY row_key
