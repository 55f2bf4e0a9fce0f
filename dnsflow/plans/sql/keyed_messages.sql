SELECT src_partition, src_offset, timezone('UTC', ingest_time) AS ingest_time, row_key, message
FROM keyed_checked
WHERE status = 'ok'
