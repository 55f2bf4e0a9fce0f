-- Every record of the four text topics once, with its UTC arrival day.
WITH recs AS (
    SELECT DISTINCT 'resolver_lines' AS topic, src_partition, src_offset, ingest_time, msg_key, value FROM resolver_lines
    UNION ALL
    SELECT DISTINCT 'keyed_records', src_partition, src_offset, ingest_time, msg_key, value FROM keyed_records
    UNION ALL
    SELECT DISTINCT 'shipper_records', src_partition, src_offset, ingest_time, msg_key, value FROM shipper_records
    UNION ALL
    SELECT DISTINCT 'wrapped_records', src_partition, src_offset, ingest_time, msg_key, value FROM wrapped_records
)
SELECT topic, src_partition, src_offset, timezone('UTC', ingest_time) AS ingest_time,
       CAST(timezone('UTC', ingest_time) AS DATE) AS ingest_day, msg_key, value
FROM recs
